-- Cohort members hour by hour.
SELECT cohort, hour, _id FROM cohorts
