"""Statistical models: explanatory regressions, binary classifiers and a headcount forecast."""
