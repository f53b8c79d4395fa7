"""Schema-generic DataFrame operators: profiling, cleaning, joins, sampling, features, metrics, models."""
