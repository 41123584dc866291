"""Column expressions shared by the operators: time parsing, draws, money."""
