-- Windowed measures plus point readings for (measure, hour) slices with no
-- windowed row; window_long and point_long are defined before this text.
slices AS (SELECT DISTINCT measure, hour FROM window_long)
SELECT *, 'window' AS source FROM window_long
UNION ALL
SELECT p.*, 'point' AS source FROM point_long p
WHERE NOT EXISTS (SELECT 1 FROM slices s WHERE s.measure = p.measure AND s.hour = p.hour)
