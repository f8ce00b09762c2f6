-- Cohort utilization ratios.
SELECT
  (SELECT avg(ucpu) FROM per_cluster WHERE cohort = 'platform') AS olm_utilization_cpu,
  (SELECT avg(ucpu) FROM per_cluster WHERE cohort = 'optional') AS optional_utilization_cpu,
  (SELECT avg(uram) FROM per_cluster WHERE cohort = 'platform') AS olm_utilization_ram,
  (SELECT avg(uram) FROM per_cluster WHERE cohort = 'optional') AS optional_utilization_ram
