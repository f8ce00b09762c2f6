-- Cohort resource means.
SELECT
  (SELECT avg(cpu) FROM per_cluster WHERE cohort = 'platform') AS avg_cpu_olm_clusters,
  (SELECT avg(nodes) FROM per_cluster WHERE cohort = 'platform') AS avg_node_olm_clusters,
  (SELECT avg(ram) FROM per_cluster WHERE cohort = 'platform') AS avg_ram_olm_clusters,
  (SELECT avg(cpu) FROM per_cluster WHERE cohort = 'optional') AS avg_cpu_optional_clusters,
  (SELECT avg(nodes) FROM per_cluster WHERE cohort = 'optional') AS avg_node_optional_clusters,
  (SELECT avg(ram) FROM per_cluster WHERE cohort = 'optional') AS avg_ram_optional_clusters,
  (SELECT avg(wcpu) FROM per_cluster WHERE cohort = 'platform') AS workload_cpu_olm_clusters,
  (SELECT avg(wram) FROM per_cluster WHERE cohort = 'platform') AS workload_ram_olm_clusters,
  (SELECT avg(wcpu) FROM per_cluster WHERE cohort = 'optional') AS workload_cpu_optional_clusters,
  (SELECT avg(wram) FROM per_cluster WHERE cohort = 'optional') AS workload_ram_optional_clusters
