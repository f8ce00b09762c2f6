-- One row per date, the copy stored last winning.
, latest AS (
  SELECT * EXCLUDE (stored) FROM typed WHERE "Date" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "Date" ORDER BY stored DESC) = 1
)
