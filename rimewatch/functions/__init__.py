"""Column expressions for JSON, timestamps, exact arithmetic, hashing and temperature rules."""
