"""Column-expression helpers: instants, local calendar, metrics, statistics."""
