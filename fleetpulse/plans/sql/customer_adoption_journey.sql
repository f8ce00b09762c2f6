-- First steps of each external customer, over the customer hours of all weeks.
SELECT email_domain, count(DISTINCT _id) AS clusters, min(seen) AS first_seen,
       min(seen) FILTER (WHERE platform) AS first_platform,
       min(seen) FILTER (WHERE platform AND package) AS first_adopted, max(seen) AS last_seen
FROM customer_hours GROUP BY email_domain
