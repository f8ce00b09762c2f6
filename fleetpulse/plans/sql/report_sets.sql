-- Cohorts and the per-cluster inputs of the report, over the hourly sets above.
, platform_cohort AS (
  SELECT DISTINCT a.hour, a._id FROM m2 a
  WHERE NOT EXISTS (SELECT 1 FROM m5 r WHERE r.hour = a.hour AND r._id = a._id AND r.name = a.name)
    AND EXISTS (SELECT 1 FROM m1 c WHERE c.hour = a.hour AND c._id = a._id)
),
active AS (
  SELECT a.* FROM m4 a
  WHERE NOT EXISTS (SELECT 1 FROM m5 r WHERE r.hour = a.hour AND r._id = a._id AND r.name = a.name)
),
optional_cohort AS (
  SELECT DISTINCT a.hour, a._id FROM active a
  WHERE EXISTS (SELECT 1 FROM m2 p WHERE p.hour = a.hour AND p._id = a._id)
    AND EXISTS (SELECT 1 FROM m1 c WHERE c.hour = a.hour AND c._id = a._id)
),
cohorts AS (
  SELECT 'platform' AS cohort, hour, _id FROM platform_cohort
  UNION ALL
  SELECT 'optional' AS cohort, hour, _id FROM optional_cohort
),
wide AS (
  SELECT hour, _id,
         max(value) FILTER (WHERE measure = 'clusters_cpu') AS clusters_cpu,
         max(value) FILTER (WHERE measure = 'clusters_nodes') AS clusters_nodes,
         max(value) FILTER (WHERE measure = 'clusters_ram') AS clusters_ram,
         max(value) FILTER (WHERE measure = 'workload_cpu') AS workload_cpu,
         max(value) FILTER (WHERE measure = 'workload_ram') AS workload_ram
  FROM gauges GROUP BY hour, _id
),
member_hours AS (
  SELECT c.cohort, c.hour, c._id,
         CASE WHEN w.clusters_cpu >= 0 THEN w.clusters_cpu END AS cpu,
         w.clusters_nodes AS nodes,
         w.clusters_ram AS ram,
         CASE WHEN w.workload_cpu >= 0 THEN w.workload_cpu END AS wcpu,
         w.workload_ram AS wram
  FROM cohorts c JOIN wide w ON w.hour = c.hour AND w._id = c._id
),
per_cluster AS (
  SELECT cohort, _id, avg(cpu) AS cpu, avg(nodes) AS nodes, avg(ram) AS ram, avg(wcpu) AS wcpu,
         avg(wram) AS wram,
         avg(CASE WHEN cpu <> 0 THEN wcpu / cpu END) AS ucpu,
         avg(CASE WHEN ram <> 0 THEN wram / ram END) AS uram
  FROM member_hours GROUP BY cohort, _id
),
ext_active AS (
  SELECT a.* FROM active a WHERE EXISTS (SELECT 1 FROM m1 c WHERE c.hour = a.hour AND c._id = a._id)
),
operator_versions AS (
  SELECT _id,
         CASE WHEN strpos(name, '.') > 0 THEN substr(name, 1, strpos(name, '.') - 1) ELSE name END AS package,
         max(CASE WHEN strpos(name, '.') > 0 THEN substr(name, strpos(name, '.') + 1) END) AS version
  FROM ext_active GROUP BY 1, 2
),
package_top AS (
  SELECT package, max(version) AS top FROM operator_versions GROUP BY package
),
per_cluster_packages AS (
  SELECT _id, count(*) AS n FROM operator_versions GROUP BY _id
)
