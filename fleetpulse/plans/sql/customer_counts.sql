-- External customers, and customers running both the platform and a package.
SELECT
  (SELECT count(DISTINCT email_domain) + coalesce(max(CASE WHEN email_domain IS NULL THEN 1 ELSE 0 END), 0) FROM m1)::BIGINT
    AS total_customers,
  (SELECT count(DISTINCT c.email_domain) FROM m1 c
     WHERE EXISTS (SELECT 1 FROM m2 p WHERE p.hour = c.hour AND p._id = c._id)
       AND EXISTS (SELECT 1 FROM m4 k WHERE k.hour = c.hour AND k._id = c._id))::BIGINT AS olm_customers
