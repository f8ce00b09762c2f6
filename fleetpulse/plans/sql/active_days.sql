-- Days on which a package was active on an external cluster; an hour belongs to the day on which it starts.
SELECT DISTINCT CAST(make_timestamp({T_US} - (hour + 1) * 3600000000) AS DATE) AS day, _id, name
FROM ext_active WHERE _id IS NOT NULL
