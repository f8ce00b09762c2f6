-- Mean of all capacity series at each step.
SELECT make_timestamp(t_us) AS t, avg(value) AS value, count(*) AS series FROM grid
WHERE metric = 'cluster:capacity_cpu_cores:sum' GROUP BY t_us
