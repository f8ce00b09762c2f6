-- Outcome of each request, and how many hours of its week have samples.
WITH parsed AS ({REQUESTS}),
fed AS (SELECT DISTINCT ((epoch_us(ts) + 3599999999) // 3600000000) * 3600000000 AS hour_end FROM samples)
SELECT p.request_id, p.report_end,
       CASE WHEN NOT p.valid THEN 'rejected'
            WHEN EXISTS (SELECT 1 FROM parsed s WHERE s.valid AND s.save AND s.report_end = p.report_end) THEN 'saved'
            ELSE 'computed' END AS outcome,
       CASE WHEN p.valid THEN NULL
            WHEN regexp_full_match(trim(r.date_arg), '[0-9]{8}') THEN 'calendar' ELSE 'format' END AS reason,
       CASE WHEN p.valid THEN (SELECT count(*) FROM fed WHERE hour_end > epoch_us(p.report_end) - 168 * 3600000000
                                 AND hour_end <= epoch_us(p.report_end)) END AS hours_with_data
FROM parsed p JOIN report_requests r ON r.request_id = p.request_id
