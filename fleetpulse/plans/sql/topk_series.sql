-- Highest-valued succeeded-component series per cluster and step.
SELECT make_timestamp(t_us) AS t, _id, labels, value FROM grid
WHERE metric = 'csv_succeeded' AND regexp_full_match(coalesce(name, ''), '(?s).*')
QUALIFY row_number() OVER (PARTITION BY t_us, _id ORDER BY (CAST(value AS VARCHAR) ILIKE '%nan%'), value DESC, label_text) <= 1
