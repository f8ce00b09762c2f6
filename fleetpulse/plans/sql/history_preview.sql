-- The five most recent reports.
SELECT * FROM latest ORDER BY "Date" DESC LIMIT 5
