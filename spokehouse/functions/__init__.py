"""Column expressions and user-defined functions callable from SQL."""
