"""Column expressions used by the operators: formatting, parsing and dates."""
