"""Table-level plans: the bronze build, audit, refresh and merge."""
