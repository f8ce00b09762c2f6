"""Series operators: step grid, instant reads, vector matching and folds."""
