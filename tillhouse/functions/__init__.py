"""Column expressions and probability functions shared across jobs."""
