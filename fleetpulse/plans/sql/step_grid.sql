-- Every series on the step grid.
SELECT metric, labels, make_timestamp(t_us) AS t, value FROM grid
