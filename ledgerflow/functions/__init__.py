"""Column expressions shared by the operators: text, amounts, tax ids, periods, display."""
