"""Column expressions for versions, weeks, run names and input paths."""
