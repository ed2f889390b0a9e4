"""Column expressions shared by the models. All are built-in Spark expressions."""
