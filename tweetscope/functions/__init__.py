"""Column expressions shared by the operators: JSON typing, text and time."""
