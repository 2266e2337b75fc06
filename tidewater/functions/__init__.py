"""Column expressions: text parsing, hashing and user-defined functions."""
