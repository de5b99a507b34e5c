"""Column expressions shared by the operators: money rounding, number parsing, ratios, dates."""
