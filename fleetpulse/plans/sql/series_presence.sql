-- Steps with a value per series and hour.
SELECT metric, labels, q AS hour, count(*) AS steps FROM grid GROUP BY metric, labels, q
