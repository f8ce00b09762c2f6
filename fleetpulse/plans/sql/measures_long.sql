-- The ten windowed measures in one long table.
SELECT 'email_clusters' AS measure, hour, _id, email_domain, CAST(NULL AS VARCHAR) AS name,
       CAST(NULL AS VARCHAR) AS version, CAST(NULL AS DOUBLE) AS value FROM m1
UNION ALL SELECT 'olm_operators', hour, _id, NULL, name, version, NULL FROM m2
UNION ALL SELECT 'olm_retired', hour, _id, NULL, name, version, NULL FROM m3
UNION ALL SELECT 'csv_operators', hour, _id, NULL, name, NULL, NULL FROM m4
UNION ALL SELECT 'retired_operators', hour, _id, NULL, name, NULL, NULL FROM m5
UNION ALL SELECT measure, hour, _id, NULL, NULL, NULL, value FROM gauges
