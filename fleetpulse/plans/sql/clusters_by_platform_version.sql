-- Clusters per healthy, unretired platform version, hourly.
SELECT p.q AS x, p.version, count(DISTINCT p._id) AS clusters
FROM healthy_platform p
WHERE NOT EXISTS (SELECT 1 FROM retired r WHERE r.t_us = p.t_us AND r._id IS NOT DISTINCT FROM p._id
                    AND r.version IS NOT DISTINCT FROM p.version
                    AND regexp_full_match(coalesce(r.name, ''), '(?s)packageserver.*'))
GROUP BY p.q, p.version
