"""Column expressions: rounding, presence tests, half-days and strict parsing."""
