"""Column expressions shared by all jobs. Each compiles to built-in Spark functions."""
