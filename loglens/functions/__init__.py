"""Column expressions for parsing access-log text."""
