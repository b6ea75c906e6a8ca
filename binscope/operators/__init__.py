"""DataFrame operators: feature preparation, splits, metrics, models and graphs."""
