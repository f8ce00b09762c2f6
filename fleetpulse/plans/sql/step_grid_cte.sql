-- Step grid over (LO, HI] with step STEP and lookback LOOK (microseconds), for
-- report end T: latest sample per series and step, plus the hour index q and
-- the labels the analyses read.
WITH raw AS (
  SELECT metric,
         list_sort(list_filter(labels, lambda x: x.value IS NOT NULL AND x.value <> '')) AS labels,
         epoch_us(ts) AS ts_us,
         value
  FROM samples
  WHERE epoch_us(ts) > {LO_US} - {LOOK_US} AND epoch_us(ts) <= {HI_US}
),
stepped AS (
  SELECT *, ((ts_us + {STEP_US} - 1) // {STEP_US}) * {STEP_US} AS t_us FROM raw
),
grid AS (
  SELECT metric, labels, t_us, ts_us, value,
         CAST(({T_US} - t_us) // 3600000000 AS INTEGER) AS q,
         NULLIF(list_filter(labels, lambda x: x.name = '_id')[1].value, '') AS _id,
         NULLIF(list_filter(labels, lambda x: x.name = 'email_domain')[1].value, '') AS email_domain,
         NULLIF(list_filter(labels, lambda x: x.name = 'name')[1].value, '') AS name,
         NULLIF(list_filter(labels, lambda x: x.name = 'version')[1].value, '') AS version,
         NULLIF(list_filter(labels, lambda x: x.name = 'reason')[1].value, '') AS reason,
         array_to_string(list_transform(labels, lambda x: x.name || '="' || x.value || '"'), ',') AS label_text
  FROM stepped
  WHERE t_us - ts_us < {LOOK_US} AND t_us > {LO_US} AND t_us <= {HI_US}
  QUALIFY row_number() OVER (PARTITION BY metric, labels, t_us ORDER BY ts_us DESC, value DESC) = 1
),
instants AS (
  SELECT CAST(range AS INTEGER) AS x FROM range(0, {HOURS})
),
external_sub AS (
  SELECT * FROM grid
  WHERE metric = 'subscription_labels'
    AND NOT regexp_full_match(coalesce(email_domain, ''), '(?s)internal.example|(.*\.|^)corp.example')
),
healthy_platform AS (
  SELECT * FROM grid
  WHERE metric = 'csv_succeeded' AND regexp_full_match(coalesce(name, ''), '(?s)packageserver.*')
    AND value > 0 AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%')
),
any_platform AS (
  SELECT DISTINCT t_us, _id FROM grid
  WHERE metric = 'csv_succeeded' AND regexp_full_match(coalesce(name, ''), '(?s)packageserver.*')
),
healthy_package AS (
  SELECT * FROM grid
  WHERE metric = 'csv_succeeded' AND name IS NOT NULL
    AND NOT regexp_full_match(name, '(?s)packageserver.*') AND value > 0 AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%')
),
retired AS (
  SELECT * FROM grid
  WHERE metric = 'csv_abnormal' AND regexp_full_match(coalesce(reason, ''), '(?s)Replaced|BeingReplaced')
)
