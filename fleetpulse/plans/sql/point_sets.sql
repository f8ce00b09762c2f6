-- Point readings of one report end {T_US} over {HOURS} hours: the instant of
-- hour x is T - 1 s for x = 0 and T - x h otherwise; a series' reading is its
-- latest sample in (instant - 300 s, instant].
WITH instants AS (
  SELECT CAST(range AS INTEGER) AS hour,
         CASE WHEN range = 0 THEN {T_US} - 1000000 ELSE {T_US} - range * 3600000000 END AS i_us
  FROM range(0, {HOURS})
),
raw AS (
  SELECT metric,
         list_sort(list_filter(labels, lambda x: x.value IS NOT NULL AND x.value <> '')) AS labels,
         epoch_us(ts) AS ts_us, value
  FROM samples
  WHERE epoch_us(ts) > {T_US} - {HOURS} * 3600000000 - 300000000 AND epoch_us(ts) <= {T_US}
),
grid AS (
  SELECT r.metric, r.labels, i.hour, r.value,
         NULLIF(list_filter(r.labels, lambda x: x.name = '_id')[1].value, '') AS _id,
         NULLIF(list_filter(r.labels, lambda x: x.name = 'email_domain')[1].value, '') AS email_domain,
         NULLIF(list_filter(r.labels, lambda x: x.name = 'name')[1].value, '') AS name,
         NULLIF(list_filter(r.labels, lambda x: x.name = 'version')[1].value, '') AS version,
         NULLIF(list_filter(r.labels, lambda x: x.name = 'reason')[1].value, '') AS reason
  FROM raw r JOIN instants i ON r.ts_us > i.i_us - 300000000 AND r.ts_us <= i.i_us
  QUALIFY row_number() OVER (PARTITION BY r.metric, r.labels, i.hour ORDER BY r.ts_us DESC, r.value DESC) = 1
),
m1 AS (
  SELECT DISTINCT hour, _id, email_domain FROM grid
  WHERE metric = 'subscription_labels'
    AND NOT regexp_full_match(coalesce(email_domain, ''), '(?s)internal.example|(.*\.|^)corp.example')
),
m2 AS (
  SELECT DISTINCT hour, _id, name, version FROM grid
  WHERE metric = 'csv_succeeded' AND regexp_full_match(coalesce(name, ''), '(?s)packageserver.*')
    AND value > 0 AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%')
),
m3 AS (
  SELECT DISTINCT hour, _id, name, version FROM grid
  WHERE metric = 'csv_abnormal' AND regexp_full_match(coalesce(name, ''), '(?s)packageserver.*')
    AND regexp_full_match(coalesce(reason, ''), '(?s)Replaced|BeingReplaced')
),
m4 AS (
  SELECT DISTINCT hour, _id, name FROM grid
  WHERE metric = 'csv_succeeded' AND name IS NOT NULL
    AND NOT regexp_full_match(name, '(?s)packageserver.*')
    AND value > 0 AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%')
),
m5 AS (
  SELECT DISTINCT hour, _id, name FROM grid
  WHERE metric = 'csv_abnormal' AND regexp_full_match(coalesce(reason, ''), '(?s)Replaced|BeingReplaced')
),
gauge_sums AS (
  SELECT CASE metric
           WHEN 'cluster:cpu_usage_cores:sum' THEN 'clusters_cpu'
           WHEN 'cluster:node_instance_type_count:sum' THEN 'clusters_nodes'
           WHEN 'cluster:memory_usage_bytes:sum' THEN 'clusters_ram'
           WHEN 'workload:cpu_usage_cores:sum' THEN 'workload_cpu'
           ELSE 'workload_ram' END AS measure,
         hour, _id,
         sum(value) / CASE WHEN metric LIKE '%memory%' THEN 1073741824.0 ELSE 1.0 END AS value
  FROM grid
  WHERE metric IN ('cluster:cpu_usage_cores:sum', 'cluster:node_instance_type_count:sum',
                   'cluster:memory_usage_bytes:sum', 'workload:cpu_usage_cores:sum',
                   'workload:memory_usage_bytes:sum')
  GROUP BY metric, hour, _id
),
gauges AS (
  SELECT measure, hour, _id,
         CASE WHEN (CAST(value AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE value END AS value
  FROM gauge_sums
)
