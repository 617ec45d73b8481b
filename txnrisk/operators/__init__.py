"""DataFrame operators: relational steps, profiling, reports, features, models, metrics."""
