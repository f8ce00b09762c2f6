-- Distinct component names split into package and version.
WITH names AS (
  SELECT DISTINCT NULLIF(list_filter(labels, lambda x: x.name = 'name')[1].value, '') AS name FROM samples
  WHERE metric IN ('csv_succeeded', 'csv_abnormal')
)
SELECT name,
       CASE WHEN strpos(name, '.') > 0 THEN substr(name, 1, strpos(name, '.') - 1) ELSE name END AS package,
       CASE WHEN strpos(name, '.') > 0 THEN substr(name, strpos(name, '.') + 1) END AS version,
       regexp_full_match(name, '(?s)packageserver.*') AS platform
FROM names WHERE name IS NOT NULL
