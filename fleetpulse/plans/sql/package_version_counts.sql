-- Clusters per (package, version) of the highest active versions.
SELECT package, version, count(*)::BIGINT AS clusters,
       (SELECT count(DISTINCT package) FROM operator_versions)::BIGINT AS distinct_packages
FROM operator_versions WHERE version IS NOT NULL GROUP BY package, version
