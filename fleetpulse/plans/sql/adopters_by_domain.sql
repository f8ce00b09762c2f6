-- External subscription series on clusters with a healthy platform and package at the same step.
, qualified AS (
  SELECT s.* FROM external_sub s
  WHERE EXISTS (SELECT 1 FROM healthy_platform p WHERE p.t_us = s.t_us AND p._id IS NOT DISTINCT FROM s._id)
    AND EXISTS (SELECT 1 FROM healthy_package k WHERE k.t_us = s.t_us AND k._id IS NOT DISTINCT FROM s._id)
)
SELECT i.x, s.email_domain, count(DISTINCT s.labels) AS series
FROM qualified s JOIN instants i ON i.x BETWEEN s.q - 2 AND s.q
GROUP BY i.x, s.email_domain
