-- Healthy, unretired package names per cluster that has a platform series, hourly.
SELECT k.q AS x, k._id, count(DISTINCT k.name) AS packages
FROM healthy_package k
WHERE NOT EXISTS (SELECT 1 FROM retired r WHERE r.t_us = k.t_us AND r._id IS NOT DISTINCT FROM k._id
                    AND r.name IS NOT DISTINCT FROM k.name)
  AND EXISTS (SELECT 1 FROM any_platform a WHERE a.t_us = k.t_us AND a._id IS NOT DISTINCT FROM k._id)
GROUP BY k.q, k._id
