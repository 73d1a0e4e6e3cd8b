"""Column expressions: extract typing, calendar and holidays, scope tests."""
