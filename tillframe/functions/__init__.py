"""Column expressions shared by the operators, implemented using only Spark built-in functions."""
