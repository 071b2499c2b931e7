"""Column expressions: text rules, score arrays and request validation."""
