-- Mean gauges of platform clusters in hours with and without each package.
, hours AS (
  SELECT DISTINCT a.hour, a._id FROM m1 a WHERE a._id IS NOT NULL AND EXISTS (SELECT 1 FROM m2 b WHERE b.hour = a.hour AND b._id = a._id)
),
running AS (SELECT DISTINCT h.hour, h._id, split_part(a.name, '.', 1) AS package FROM hours h JOIN active a ON a.hour = h.hour AND a._id = h._id),
readings AS (
  SELECT h.hour, h._id, g.measure, g.value FROM hours h JOIN gauges g ON g.hour = h.hour AND g._id = h._id
  WHERE isfinite(g.value) AND (g.value >= 0 OR g.measure NOT IN ('clusters_cpu', 'workload_cpu'))
),
measures AS (SELECT unnest(['clusters_cpu', 'clusters_nodes', 'clusters_ram', 'workload_cpu', 'workload_ram']) AS measure),
sides AS (
  SELECT p.package, v.measure, v._id, r.package IS NOT NULL AS runs, avg(v.value) AS value
  FROM (SELECT DISTINCT package FROM running) p CROSS JOIN readings v
  LEFT JOIN running r ON r.package = p.package AND r.hour = v.hour AND r._id = v._id
  GROUP BY ALL
)
SELECT p.package, m.measure, count(s.value) FILTER (WHERE runs) AS clusters_with, avg(s.value) FILTER (WHERE runs) AS mean_with,
       count(s.value) FILTER (WHERE NOT runs) AS clusters_without, avg(s.value) FILTER (WHERE NOT runs) AS mean_without
FROM (SELECT DISTINCT package FROM running) p CROSS JOIN measures m LEFT JOIN sides s ON s.package = p.package AND s.measure = m.measure
GROUP BY p.package, m.measure
