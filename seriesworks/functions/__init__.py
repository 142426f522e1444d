"""Column expressions: text parsing, rounding and rule-based labels."""
