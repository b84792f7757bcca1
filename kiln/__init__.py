"""kiln: train, score and evaluate boosted-tree classifiers on Spark DataFrames.

The package rebuilds a tabular classification workflow (read CSV uploads,
split exactly, fit gradient-boosted trees, score, report) as distributed
DataFrame jobs:

- ``kiln.sources``: raw two-header CSV uploads, split folders, tables, models.
- ``kiln.operators``: splitting, feature handling, metrics, boosting.
- ``kiln.functions``: small column expressions shared by the operators.
- ``kiln.plans``: the jobs that compose operators into workflows and reports.
- ``kiln.streaming``: Structured Streaming versions of the ingest and report jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
