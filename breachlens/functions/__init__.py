"""Column expressions: keyword rules and tolerant parsers."""
