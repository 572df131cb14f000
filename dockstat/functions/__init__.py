"""Column expressions shared by the operators: time, JSON, rates and labels."""
