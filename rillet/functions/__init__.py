"""Column expressions shared by the operators: JSON fields, days, names."""
