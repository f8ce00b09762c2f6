-- Capacity series plus the cluster's top CPU-usage series at each step, carrying `prometheus`.
, right_top AS (
  SELECT t_us, _id, value AS rv, list_filter(labels, lambda x: x.name = 'prometheus') AS carried FROM grid
  WHERE metric = 'cluster:cpu_usage_cores:sum'
  QUALIFY row_number() OVER (PARTITION BY t_us, _id
                             ORDER BY (CAST(value AS VARCHAR) ILIKE '%nan%'), value DESC, label_text) = 1
)
SELECT make_timestamp(l.t_us) AS t,
       list_sort(list_concat(list_filter(l.labels, lambda x: x.name <> 'prometheus'), r.carried)) AS labels,
       l.value + r.rv AS value
FROM grid l JOIN right_top r ON r.t_us = l.t_us AND r._id IS NOT DISTINCT FROM l._id
WHERE l.metric = 'cluster:capacity_cpu_cores:sum'
