-- Share of (cluster, package) rows at the fleet's highest version.
SELECT 100.0 * count(*) FILTER (WHERE o.version IS NOT NULL AND o.version = t.top) / nullif(count(*), 0)
         AS latest_version
FROM operator_versions o JOIN package_top t ON t.package = o.package
