"""tabforge: Spark-native feature engineering and scoring for related credit tables.

The package turns a parent table (applicants) and its child tables (loans and
their monthly histories) into model-ready features and class probabilities.
Every step is a DataFrame transformation or an MLlib stage, so the same code
runs on a laptop and on a large cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
