"""Column expressions shared by the operators (parsing, time bounds, names)."""
