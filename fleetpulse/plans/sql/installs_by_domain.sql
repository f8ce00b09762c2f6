-- Clusters per (domain, package name) with the package healthy and unretired on a platform cluster.
, top_domain AS (
  SELECT t_us, _id, email_domain FROM external_sub
  QUALIFY row_number() OVER (PARTITION BY t_us, _id ORDER BY (CAST(value AS VARCHAR) ILIKE '%nan%'), value DESC, label_text) = 1
),
installs AS (
  SELECT DISTINCT k.t_us, k.q, k._id, k.name FROM healthy_package k
  WHERE NOT EXISTS (SELECT 1 FROM retired r WHERE r.t_us = k.t_us AND r._id IS NOT DISTINCT FROM k._id
                      AND r.name IS NOT DISTINCT FROM k.name)
    AND EXISTS (SELECT 1 FROM healthy_platform p WHERE p.t_us = k.t_us AND p._id IS NOT DISTINCT FROM k._id)
),
tagged AS (
  SELECT n.q, n._id, n.name, d.email_domain FROM installs n
  JOIN top_domain d ON d.t_us = n.t_us AND d._id IS NOT DISTINCT FROM n._id
)
SELECT i.x, t.email_domain, t.name, count(DISTINCT t._id) AS clusters
FROM tagged t JOIN instants i ON i.x BETWEEN t.q - 2 AND t.q
GROUP BY i.x, t.email_domain, t.name
