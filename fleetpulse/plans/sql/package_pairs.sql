-- Packages that share clusters, over the highest active versions.
, known AS (SELECT DISTINCT _id, package FROM operator_versions WHERE _id IS NOT NULL),
per_package AS (SELECT package, count(*) AS n FROM known GROUP BY package)
SELECT a.package AS package_a, b.package AS package_b, count(*) AS clusters, any_value(pa.n) AS clusters_a, any_value(pb.n) AS clusters_b,
       count(*) * (SELECT count(DISTINCT _id) FROM known) / (any_value(pa.n)::DOUBLE * any_value(pb.n)) AS lift
FROM known a JOIN known b ON a._id = b._id AND a.package < b.package
JOIN per_package pa ON pa.package = a.package JOIN per_package pb ON pb.package = b.package
GROUP BY a.package, b.package
