-- Packages per external cluster: mean and band counts.
SELECT avg(n)::DOUBLE AS avg_cluster,
       count(*) FILTER (WHERE n = 1)::BIGINT AS clusters_one,
       count(*) FILTER (WHERE n BETWEEN 2 AND 5)::BIGINT AS "clusters_twoToFour",
       count(*) FILTER (WHERE n BETWEEN 6 AND 9)::BIGINT AS "clusters_fiveToNine",
       count(*) FILTER (WHERE n >= 10)::BIGINT AS "cluster_MoreTen"
FROM per_cluster_packages
