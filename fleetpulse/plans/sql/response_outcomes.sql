-- How the attempts for each weekly run, measure and hour ended.
WITH attempts AS (
  SELECT *, CASE WHEN NOT json_valid(body) THEN 'invalid'
                 WHEN json_extract_string(body, '$.status') = 'success' THEN 'success' ELSE 'error' END AS ended
  FROM (SELECT DISTINCT * FROM responses)
),
used AS (
  SELECT report_end, measure, hour, kind, coalesce(json_array_length(body, '$.data.result'), 0) AS elements
  FROM attempts WHERE ended = 'success'
  QUALIFY row_number() OVER (PARTITION BY report_end, measure, hour
                             ORDER BY kind = 'range' DESC, attempt DESC, fetched_at DESC, body DESC) = 1
)
SELECT a.report_end, a.measure, a.hour,
       count(*) FILTER (WHERE a.kind = 'range') AS range_attempts, count(*) FILTER (WHERE a.kind = 'point') AS point_attempts,
       count(*) FILTER (WHERE ended = 'success') AS successes, count(*) FILTER (WHERE ended = 'error') AS errors,
       count(*) FILTER (WHERE ended = 'invalid') AS invalid,
       coalesce(any_value(u.kind), 'none') AS source, any_value(u.elements) AS elements
FROM attempts a LEFT JOIN used u ON u.report_end = a.report_end AND u.measure = a.measure AND u.hour = a.hour
GROUP BY a.report_end, a.measure, a.hour
