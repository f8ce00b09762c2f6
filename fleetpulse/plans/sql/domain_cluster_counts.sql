-- Clusters per external domain for one report end.
SELECT make_timestamp({T_US}) AS report_end, email_domain, count(DISTINCT _id) AS clusters
FROM m1 GROUP BY email_domain
