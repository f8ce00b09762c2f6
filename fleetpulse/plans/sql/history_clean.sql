-- Every stored history row, typed.
SELECT * EXCLUDE (stored) FROM typed
