-- Raw rows and kinds of dirt per metric and UTC day.
WITH base AS (
  SELECT metric, CAST(timezone('UTC', ts) AS DATE) AS day,
         list_sort(list_filter(labels, lambda x: x.value IS NOT NULL AND x.value <> '')) AS labels,
         ts, value, received,
         NULLIF(list_filter(labels, lambda x: x.name = '_id')[1].value, '') AS _id
  FROM samples
),
per_sample AS (
  SELECT metric, day, labels, ts, value, count(*) AS n,
         sum(CASE WHEN (CAST(value AS VARCHAR) ILIKE '%nan%') THEN 1 ELSE 0 END) AS nan,
         sum(CASE WHEN value < 0 THEN 1 ELSE 0 END) AS neg,
         sum(CASE WHEN epoch_us(received) - epoch_us(ts) > 3600000000 THEN 1 ELSE 0 END) AS late,
         sum(CASE WHEN ts > received THEN 1 ELSE 0 END) AS future,
         sum(CASE WHEN _id IS NULL THEN 1 ELSE 0 END) AS noid
  FROM base GROUP BY metric, day, labels, ts, value
)
SELECT metric, day, sum(n)::BIGINT AS rows, (sum(n) - count(*))::BIGINT AS repeats,
       sum(nan)::BIGINT AS nan_values, sum(neg)::BIGINT AS negative_values, sum(late)::BIGINT AS late_rows,
       sum(future)::BIGINT AS future_rows, sum(noid)::BIGINT AS missing_id
FROM per_sample GROUP BY metric, day
