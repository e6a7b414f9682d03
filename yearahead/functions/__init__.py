"""Column expressions for months, time zones, numeric operations and rolling statistics."""
