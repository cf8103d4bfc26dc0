"""Column expressions for JSON, strings, numbers, timestamps and keys."""
