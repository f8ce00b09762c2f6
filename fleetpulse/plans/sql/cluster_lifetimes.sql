-- First and last sample time per cluster, and its distinct samples, series and metrics.
WITH base AS (
  SELECT metric,
         list_sort(list_filter(labels, lambda x: x.value IS NOT NULL AND x.value <> '')) AS labels,
         ts, value, NULLIF(list_filter(labels, lambda x: x.name = '_id')[1].value, '') AS _id
  FROM samples
),
dist AS (SELECT DISTINCT _id, metric, labels, ts, value FROM base WHERE _id IS NOT NULL)
SELECT _id, min(ts) AS first_ts, max(ts) AS last_ts, count(*)::BIGINT AS samples,
       count(DISTINCT (metric, labels))::BIGINT AS series, count(DISTINCT metric)::BIGINT AS metrics
FROM dist GROUP BY _id
