-- One row per series and hour of the clean samples, the hour named by its end.
SELECT metric, labels, to_timestamp(ceil(epoch_us(ts) / 3600000000.0) * 3600) AS hour, count(*) AS samples,
       count(*) FILTER (WHERE CAST(value AS VARCHAR) NOT IN ('nan', 'inf', '-inf')) AS finite,
       min(value) FILTER (WHERE CAST(value AS VARCHAR) NOT IN ('nan', 'inf', '-inf')) AS min_value,
       max(value) FILTER (WHERE CAST(value AS VARCHAR) NOT IN ('nan', 'inf', '-inf')) AS max_value,
       sum(value) FILTER (WHERE CAST(value AS VARCHAR) NOT IN ('nan', 'inf', '-inf')) AS sum_value,
       min(ts) AS first_ts, max(ts) AS last_ts, last(value ORDER BY ts, value) AS last_value
FROM landed GROUP BY 1, 2, 3
