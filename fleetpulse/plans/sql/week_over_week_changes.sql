-- Each figure beside the previous report's value.
, ranked AS (SELECT *, row_number() OVER (ORDER BY "Date") AS rnk FROM latest),
longf AS (
  SELECT r."Date", r.rnk, v.measure, v.value FROM ranked r,
  LATERAL (VALUES
    ('total_customers', CAST(r."total_customers" AS DOUBLE)),
    ('olm_customers', CAST(r."olm_customers" AS DOUBLE)),
    ('unique_operators', CAST(r."unique_operators" AS DOUBLE)),
    ('olm_clusters', CAST(r."olm_clusters" AS DOUBLE)),
    ('optional_clusters', CAST(r."optional_clusters" AS DOUBLE)),
    ('avg_cpu_olm_clusters', CAST(r."avg_cpu_olm_clusters" AS DOUBLE)),
    ('avg_node_olm_clusters', CAST(r."avg_node_olm_clusters" AS DOUBLE)),
    ('avg_ram_olm_clusters', CAST(r."avg_ram_olm_clusters" AS DOUBLE)),
    ('avg_cpu_optional_clusters', CAST(r."avg_cpu_optional_clusters" AS DOUBLE)),
    ('avg_node_optional_clusters', CAST(r."avg_node_optional_clusters" AS DOUBLE)),
    ('avg_ram_optional_clusters', CAST(r."avg_ram_optional_clusters" AS DOUBLE)),
    ('workload_cpu_olm_clusters', CAST(r."workload_cpu_olm_clusters" AS DOUBLE)),
    ('workload_ram_olm_clusters', CAST(r."workload_ram_olm_clusters" AS DOUBLE)),
    ('workload_cpu_optional_clusters', CAST(r."workload_cpu_optional_clusters" AS DOUBLE)),
    ('workload_ram_optional_clusters', CAST(r."workload_ram_optional_clusters" AS DOUBLE)),
    ('olm_utilization_cpu', CAST(r."olm_utilization_cpu" AS DOUBLE)),
    ('optional_utilization_cpu', CAST(r."optional_utilization_cpu" AS DOUBLE)),
    ('olm_utilization_ram', CAST(r."olm_utilization_ram" AS DOUBLE)),
    ('optional_utilization_ram', CAST(r."optional_utilization_ram" AS DOUBLE)),
    ('avg_cluster', CAST(r."avg_cluster" AS DOUBLE)),
    ('clusters_one', CAST(r."clusters_one" AS DOUBLE)),
    ('clusters_twoToFour', CAST(r."clusters_twoToFour" AS DOUBLE)),
    ('clusters_fiveToNine', CAST(r."clusters_fiveToNine" AS DOUBLE)),
    ('cluster_MoreTen', CAST(r."cluster_MoreTen" AS DOUBLE)),
    ('latest_version', CAST(r."latest_version" AS DOUBLE))
  ) AS v(measure, value)
)
SELECT a."Date", a.measure, a.value, b.value AS previous, a.value - b.value AS change,
       CASE WHEN b.value <> 0 THEN a.value / b.value END AS ratio
FROM longf a LEFT JOIN longf b ON b.rnk = a.rnk - 1 AND b.measure = a.measure
