-- Healthy, unretired platform component names per cluster, hourly.
SELECT p.q AS x, p._id, count(DISTINCT p.name) AS components
FROM healthy_platform p
WHERE NOT EXISTS (SELECT 1 FROM retired r WHERE r.t_us = p.t_us AND r._id IS NOT DISTINCT FROM p._id
                    AND r.name IS NOT DISTINCT FROM p.name)
GROUP BY p.q, p._id
