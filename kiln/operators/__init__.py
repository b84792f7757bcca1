"""DataFrame operators: splits, features, metrics, running totals and boosting."""
