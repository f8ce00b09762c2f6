-- Clusters per package for one report end, and those on its greatest version.
SELECT make_timestamp({T_US}) AS report_end, o.package, count(*)::BIGINT AS clusters,
       count(*) FILTER (WHERE o.version = t.top)::BIGINT AS latest_clusters
FROM operator_versions o JOIN package_top t ON t.package = o.package
GROUP BY o.package
