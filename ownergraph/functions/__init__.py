"""Column expressions for text, ids and timestamps."""
