-- Spread of each package version, over the active days of all weeks.
, named AS (
  SELECT DISTINCT day, _id, split_part(name, '.', 1) AS package,
         CASE WHEN strpos(name, '.') > 0 THEN substr(name, strpos(name, '.') + 1) END AS version
  FROM active_days
)
SELECT n.package, n.version, n.day, count(DISTINCT n._id) AS clusters,
       count(DISTINCT n._id) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM named b WHERE b.package = n.package AND b.version = n.version AND b._id = n._id AND b.day < n.day
       )) AS new_clusters,
       CAST(n.day - (SELECT min(f.day) FROM named f WHERE f.package = n.package AND f.version = n.version) AS INTEGER) AS days_out,
       count(DISTINCT n._id) / (SELECT count(DISTINCT a._id) FROM named a WHERE a.package = n.package AND a.day = n.day) AS share
FROM named n WHERE n.version IS NOT NULL
GROUP BY n.package, n.version, n.day
