-- The hourly sets of one report end, as the saved responses hold them.
WITH held AS (SELECT * FROM ({MEASURES}) WHERE report_end = make_timestamp({T_US})),
m1 AS (SELECT DISTINCT hour, _id, email_domain FROM held WHERE measure = 'email_clusters'),
m2 AS (SELECT DISTINCT hour, _id, name, version FROM held WHERE measure = 'olm_operators'),
m4 AS (SELECT DISTINCT hour, _id, name FROM held WHERE measure = 'csv_operators'),
m5 AS (SELECT DISTINCT hour, _id, name FROM held WHERE measure = 'retired_operators'),
gauges AS (
  SELECT measure, hour, _id, value FROM held
  WHERE (measure LIKE 'clusters%' OR measure LIKE 'workload%') AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%')
)
