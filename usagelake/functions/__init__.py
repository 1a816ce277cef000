"""Column expressions shared by the operators: JSON, timestamps and text."""
