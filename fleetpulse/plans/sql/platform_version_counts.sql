-- Clusters per highest healthy, unretired platform version.
, versions AS (
  SELECT a._id, max(a.version) AS version FROM m2 a
  WHERE a.version IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM m3 r WHERE r.hour = a.hour AND r._id = a._id AND r.name = a.name
                      AND r.version = a.version)
    AND EXISTS (SELECT 1 FROM m1 c WHERE c.hour = a.hour AND c._id = a._id)
  GROUP BY a._id
)
SELECT version, count(*)::BIGINT AS clusters FROM versions GROUP BY version
