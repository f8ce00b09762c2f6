-- Failed installs of one report end, from the grid of the hourly sets.
, failing AS (
  SELECT DISTINCT split_part(name, '.', 1) AS component, reason, _id, hour FROM grid
  WHERE metric = 'csv_abnormal' AND _id IS NOT NULL AND name IS NOT NULL
    AND NOT regexp_full_match(coalesce(reason, ''), '(?s)Replaced|BeingReplaced')
),
well AS (
  SELECT DISTINCT split_part(name, '.', 1) AS component, _id, hour FROM grid
  WHERE metric = 'csv_succeeded' AND value > 0 AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%')
),
recovered AS (
  SELECT DISTINCT f.component, f.reason, f._id
  FROM (SELECT component, reason, _id, min(hour) AS last_hour FROM failing GROUP BY ALL) f
  JOIN well w ON w.component = f.component AND w._id = f._id AND w.hour < f.last_hour
)
SELECT component, reason, count(DISTINCT _id) AS clusters, count(*) AS cluster_hours,
       (SELECT count(*) FROM recovered r WHERE r.component = f.component AND r.reason IS NOT DISTINCT FROM f.reason)
         AS recovered_clusters
FROM failing f GROUP BY component, reason
