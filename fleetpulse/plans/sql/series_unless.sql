-- Succeeded-component series without a retired-or-abnormal series of the same (_id, name) at the step.
SELECT make_timestamp(l.t_us) AS t, l.metric, l.labels, l.value FROM grid l
WHERE l.metric = 'csv_succeeded'
  AND NOT EXISTS (SELECT 1 FROM grid r WHERE r.metric = 'csv_abnormal' AND r.t_us = l.t_us
                    AND r._id IS NOT DISTINCT FROM l._id AND r.name IS NOT DISTINCT FROM l.name)
