-- The 26-column weekly report row of one report end.
SELECT
  strftime(make_timestamp({T_US})::DATE, '%-m/%-d/%Y') AS "Date",
  (SELECT count(DISTINCT email_domain) + coalesce(max(CASE WHEN email_domain IS NULL THEN 1 ELSE 0 END), 0) FROM m1)::BIGINT
    AS total_customers,
  (SELECT count(DISTINCT c.email_domain) FROM m1 c
     WHERE EXISTS (SELECT 1 FROM m2 p WHERE p.hour = c.hour AND p._id = c._id)
       AND EXISTS (SELECT 1 FROM m4 k WHERE k.hour = c.hour AND k._id = c._id))::BIGINT AS olm_customers,
  (SELECT count(*) FROM (
     SELECT DISTINCT CASE WHEN strpos(a.name, '.') > 0 THEN substr(a.name, 1, strpos(a.name, '.') - 1)
                          ELSE a.name END AS package, c.email_domain
     FROM active a JOIN m1 c ON c.hour = a.hour AND c._id = a._id
     WHERE EXISTS (SELECT 1 FROM m2 p WHERE p.hour = a.hour AND p._id = a._id)))::BIGINT AS unique_operators,
  (SELECT count(DISTINCT _id) FROM platform_cohort)::BIGINT AS olm_clusters,
  (SELECT count(DISTINCT _id) FROM optional_cohort)::BIGINT AS optional_clusters,
  (SELECT avg(cpu) FROM per_cluster WHERE cohort = 'platform') AS avg_cpu_olm_clusters,
  (SELECT avg(nodes) FROM per_cluster WHERE cohort = 'platform') AS avg_node_olm_clusters,
  (SELECT avg(ram) FROM per_cluster WHERE cohort = 'platform') AS avg_ram_olm_clusters,
  (SELECT avg(cpu) FROM per_cluster WHERE cohort = 'optional') AS avg_cpu_optional_clusters,
  (SELECT avg(nodes) FROM per_cluster WHERE cohort = 'optional') AS avg_node_optional_clusters,
  (SELECT avg(ram) FROM per_cluster WHERE cohort = 'optional') AS avg_ram_optional_clusters,
  (SELECT avg(wcpu) FROM per_cluster WHERE cohort = 'platform') AS workload_cpu_olm_clusters,
  (SELECT avg(wram) FROM per_cluster WHERE cohort = 'platform') AS workload_ram_olm_clusters,
  (SELECT avg(wcpu) FROM per_cluster WHERE cohort = 'optional') AS workload_cpu_optional_clusters,
  (SELECT avg(wram) FROM per_cluster WHERE cohort = 'optional') AS workload_ram_optional_clusters,
  (SELECT avg(ucpu) FROM per_cluster WHERE cohort = 'platform') AS olm_utilization_cpu,
  (SELECT avg(ucpu) FROM per_cluster WHERE cohort = 'optional') AS optional_utilization_cpu,
  (SELECT avg(uram) FROM per_cluster WHERE cohort = 'platform') AS olm_utilization_ram,
  (SELECT avg(uram) FROM per_cluster WHERE cohort = 'optional') AS optional_utilization_ram,
  (SELECT avg(n) FROM per_cluster_packages)::DOUBLE AS avg_cluster,
  (SELECT count(*) FROM per_cluster_packages WHERE n = 1)::BIGINT AS clusters_one,
  (SELECT count(*) FROM per_cluster_packages WHERE n BETWEEN 2 AND 5)::BIGINT AS "clusters_twoToFour",
  (SELECT count(*) FROM per_cluster_packages WHERE n BETWEEN 6 AND 9)::BIGINT AS "clusters_fiveToNine",
  (SELECT count(*) FROM per_cluster_packages WHERE n >= 10)::BIGINT AS "cluster_MoreTen",
  (SELECT 100.0 * count(*) FILTER (WHERE o.version IS NOT NULL AND o.version = t.top) / nullif(count(*), 0)
     FROM operator_versions o JOIN package_top t ON t.package = o.package) AS latest_version
