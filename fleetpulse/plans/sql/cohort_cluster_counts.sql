-- Clusters ever in each cohort.
SELECT (SELECT count(DISTINCT _id) FROM platform_cohort)::BIGINT AS olm_clusters,
       (SELECT count(DISTINCT _id) FROM optional_cohort)::BIGINT AS optional_clusters
