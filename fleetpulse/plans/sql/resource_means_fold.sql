-- Cohort resource means with the hour-by-hour re-averaging: with a cluster's
-- values v0..v(n-1) in hour order, the fold equals v0 / 2^(n-1) plus the sum
-- of v_i / 2^(n-i) for i >= 1.
, points AS (
  SELECT cohort, _id, hour, g.gauge, g.v FROM member_hours,
  LATERAL (VALUES ('cpu', cpu), ('nodes', nodes), ('ram', ram), ('wcpu', wcpu), ('wram', wram)) AS g(gauge, v)
  WHERE g.v IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cohort, _id, gauge ORDER BY hour) - 1 AS r,
         count(*) OVER (PARTITION BY cohort, _id, gauge) AS n
  FROM points
),
folded AS (
  SELECT cohort, _id, gauge,
         sum(v * CASE WHEN r = 0 THEN pow(0.5, n - 1) ELSE pow(0.5, n - r) END) AS f
  FROM ranked GROUP BY cohort, _id, gauge
),
fleet AS (SELECT cohort, gauge, avg(f) AS m FROM folded GROUP BY cohort, gauge)
SELECT
  (SELECT m FROM fleet WHERE cohort = 'platform' AND gauge = 'cpu') AS avg_cpu_olm_clusters,
  (SELECT m FROM fleet WHERE cohort = 'platform' AND gauge = 'nodes') AS avg_node_olm_clusters,
  (SELECT m FROM fleet WHERE cohort = 'platform' AND gauge = 'ram') AS avg_ram_olm_clusters,
  (SELECT m FROM fleet WHERE cohort = 'optional' AND gauge = 'cpu') AS avg_cpu_optional_clusters,
  (SELECT m FROM fleet WHERE cohort = 'optional' AND gauge = 'nodes') AS avg_node_optional_clusters,
  (SELECT m FROM fleet WHERE cohort = 'optional' AND gauge = 'ram') AS avg_ram_optional_clusters,
  (SELECT m FROM fleet WHERE cohort = 'platform' AND gauge = 'wcpu') AS workload_cpu_olm_clusters,
  (SELECT m FROM fleet WHERE cohort = 'platform' AND gauge = 'wram') AS workload_ram_olm_clusters,
  (SELECT m FROM fleet WHERE cohort = 'optional' AND gauge = 'wcpu') AS workload_cpu_optional_clusters,
  (SELECT m FROM fleet WHERE cohort = 'optional' AND gauge = 'wram') AS workload_ram_optional_clusters
