"""Column expressions shared by the operators: exact ratios, labels, text parsing."""
