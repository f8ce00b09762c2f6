-- External subscription series per domain in the 3 hours before each instant.
SELECT i.x, s.email_domain, count(DISTINCT s.labels) AS series
FROM external_sub s JOIN instants i ON i.x BETWEEN s.q - 2 AND s.q
GROUP BY i.x, s.email_domain
