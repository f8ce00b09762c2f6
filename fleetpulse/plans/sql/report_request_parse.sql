-- Requests to report ends and save decisions.
SELECT request_id,
       CASE WHEN regexp_full_match(trim(date_arg), '[0-9]{8}')
            THEN CAST(CAST(try_strptime(trim(date_arg), '%m%d%Y') AS DATE) AS TIMESTAMP) END AS report_end,
       (regexp_full_match(trim(date_arg), '[0-9]{8}') AND try_strptime(trim(date_arg), '%m%d%Y') IS NOT NULL) AS valid,
       coalesce(save_arg IN ('y', 'yes'), false) AS save
FROM report_requests
