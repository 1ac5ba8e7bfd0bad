"""Column expressions that use only built-in Spark functions and do not trigger jobs."""
