"""Column expressions shared by the operators; none needs a Python UDF."""
