"""Column expressions: cleaning rule, exact money, wall-clock time, text."""
