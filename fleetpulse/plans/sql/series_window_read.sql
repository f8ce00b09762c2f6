SELECT labels, count(*) AS steps, avg(value) AS mean FROM grid WHERE metric = 'csv_succeeded' GROUP BY labels
