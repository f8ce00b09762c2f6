-- Hourly mean of per-step means of one gauge over series on clusters {WITH} the platform.
, eligible AS (
  SELECT s.t_us, s.q, s.value / {DIV} AS v FROM grid s
  WHERE s.metric = '{METRIC}'
    AND {NOT} EXISTS (SELECT 1 FROM any_platform a WHERE a.t_us = s.t_us AND a._id IS NOT DISTINCT FROM s._id)
),
per_step AS (SELECT t_us, q, avg(v) AS v FROM eligible GROUP BY t_us, q)
SELECT q AS x, avg(v) AS value FROM per_step GROUP BY q
