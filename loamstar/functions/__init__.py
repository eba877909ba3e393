"""Column expressions for strings and timestamps."""
