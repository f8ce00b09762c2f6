-- Clean, deduplicated samples with their cluster and UTC day.
WITH cleaned AS (
  SELECT metric,
         NULLIF(list_filter(labels, lambda x: x.name = '_id')[1].value, '') AS _id,
         list_sort(list_filter(labels, lambda x: x.value IS NOT NULL AND x.value <> '')) AS labels,
         ts, value, received
  FROM samples
)
SELECT metric, _id, labels, ts, value, min(received) AS received, CAST(timezone('UTC', ts) AS DATE) AS day
FROM cleaned WHERE _id IS NOT NULL
GROUP BY metric, _id, labels, ts, value
