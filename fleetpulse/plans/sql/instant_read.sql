-- Latest sample per series in (T - 300 s, T].
WITH raw AS (
  SELECT metric,
         list_sort(list_filter(labels, lambda x: x.value IS NOT NULL AND x.value <> '')) AS labels,
         epoch_us(ts) AS ts_us, value
  FROM samples
  WHERE epoch_us(ts) > {T_US} - 300000000 AND epoch_us(ts) <= {T_US}
)
SELECT metric, labels, make_timestamp(ts_us) AS ts, value FROM raw
QUALIFY row_number() OVER (PARTITION BY metric, labels ORDER BY ts_us DESC, value DESC) = 1
