"""DataFrame operators: validation, grouping, profiling, change feeds, listings."""
