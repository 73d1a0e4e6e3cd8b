"""DataFrame operators: features, quality checks, profiling and delay reports."""
