-- Kept history text as typed report rows; `stored` is the row's position in storage.
WITH typed AS (
  SELECT
  CAST(try_strptime(nullif(regexp_replace(regexp_replace(trim("Date"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), ''), '%m/%d/%Y') AS DATE) AS "Date",
  CASE WHEN regexp_full_match(nullif(regexp_replace(regexp_replace(trim("total_customers"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), ''), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(nullif(regexp_replace(regexp_replace(trim("total_customers"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), ''), '\.0+$', '') AS BIGINT) END AS "total_customers",
  CASE WHEN regexp_full_match(nullif(regexp_replace(regexp_replace(trim("olm_customers"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), ''), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(nullif(regexp_replace(regexp_replace(trim("olm_customers"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), ''), '\.0+$', '') AS BIGINT) END AS "olm_customers",
  CASE WHEN regexp_full_match(nullif(regexp_replace(regexp_replace(trim("unique_operators"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), ''), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(nullif(regexp_replace(regexp_replace(trim("unique_operators"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), ''), '\.0+$', '') AS BIGINT) END AS "unique_operators",
  CASE WHEN regexp_full_match(nullif(regexp_replace(regexp_replace(trim("olm_clusters"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), ''), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(nullif(regexp_replace(regexp_replace(trim("olm_clusters"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), ''), '\.0+$', '') AS BIGINT) END AS "olm_clusters",
  CASE WHEN regexp_full_match(nullif(regexp_replace(regexp_replace(trim("optional_clusters"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), ''), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(nullif(regexp_replace(regexp_replace(trim("optional_clusters"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), ''), '\.0+$', '') AS BIGINT) END AS "optional_clusters",
  TRY_CAST(nullif(regexp_replace(regexp_replace(trim("avg_cpu_olm_clusters"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), '') AS DOUBLE) AS "avg_cpu_olm_clusters",
  TRY_CAST(nullif(regexp_replace(regexp_replace(trim("avg_node_olm_clusters"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), '') AS DOUBLE) AS "avg_node_olm_clusters",
  TRY_CAST(nullif(regexp_replace(regexp_replace(trim("avg_ram_olm_clusters"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), '') AS DOUBLE) AS "avg_ram_olm_clusters",
  TRY_CAST(nullif(regexp_replace(regexp_replace(trim("avg_cpu_optional_clusters"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), '') AS DOUBLE) AS "avg_cpu_optional_clusters",
  TRY_CAST(nullif(regexp_replace(regexp_replace(trim("avg_node_optional_clusters"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), '') AS DOUBLE) AS "avg_node_optional_clusters",
  TRY_CAST(nullif(regexp_replace(regexp_replace(trim("avg_ram_optional_clusters"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), '') AS DOUBLE) AS "avg_ram_optional_clusters",
  TRY_CAST(nullif(regexp_replace(regexp_replace(trim("workload_cpu_olm_clusters"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), '') AS DOUBLE) AS "workload_cpu_olm_clusters",
  TRY_CAST(nullif(regexp_replace(regexp_replace(trim("workload_ram_olm_clusters"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), '') AS DOUBLE) AS "workload_ram_olm_clusters",
  TRY_CAST(nullif(regexp_replace(regexp_replace(trim("workload_cpu_optional_clusters"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), '') AS DOUBLE) AS "workload_cpu_optional_clusters",
  TRY_CAST(nullif(regexp_replace(regexp_replace(trim("workload_ram_optional_clusters"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), '') AS DOUBLE) AS "workload_ram_optional_clusters",
  TRY_CAST(nullif(regexp_replace(regexp_replace(trim("olm_utilization_cpu"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), '') AS DOUBLE) AS "olm_utilization_cpu",
  TRY_CAST(nullif(regexp_replace(regexp_replace(trim("optional_utilization_cpu"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), '') AS DOUBLE) AS "optional_utilization_cpu",
  TRY_CAST(nullif(regexp_replace(regexp_replace(trim("olm_utilization_ram"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), '') AS DOUBLE) AS "olm_utilization_ram",
  TRY_CAST(nullif(regexp_replace(regexp_replace(trim("optional_utilization_ram"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), '') AS DOUBLE) AS "optional_utilization_ram",
  TRY_CAST(nullif(regexp_replace(regexp_replace(trim("avg_cluster"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), '') AS DOUBLE) AS "avg_cluster",
  CASE WHEN regexp_full_match(nullif(regexp_replace(regexp_replace(trim("clusters_one"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), ''), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(nullif(regexp_replace(regexp_replace(trim("clusters_one"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), ''), '\.0+$', '') AS BIGINT) END AS "clusters_one",
  CASE WHEN regexp_full_match(nullif(regexp_replace(regexp_replace(trim("clusters_twoToFour"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), ''), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(nullif(regexp_replace(regexp_replace(trim("clusters_twoToFour"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), ''), '\.0+$', '') AS BIGINT) END AS "clusters_twoToFour",
  CASE WHEN regexp_full_match(nullif(regexp_replace(regexp_replace(trim("clusters_fiveToNine"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), ''), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(nullif(regexp_replace(regexp_replace(trim("clusters_fiveToNine"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), ''), '\.0+$', '') AS BIGINT) END AS "clusters_fiveToNine",
  CASE WHEN regexp_full_match(nullif(regexp_replace(regexp_replace(trim("cluster_MoreTen"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), ''), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(nullif(regexp_replace(regexp_replace(trim("cluster_MoreTen"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), ''), '\.0+$', '') AS BIGINT) END AS "cluster_MoreTen",
  TRY_CAST(nullif(regexp_replace(regexp_replace(trim("latest_version"), '^\[(.*)\]$', '\1', 's'), '^''(.*)''$|^"(.*)"$', '\1\2', 's'), '') AS DOUBLE) AS "latest_version",
  row_number() OVER () AS stored
  FROM report_history
)
