"""Column expressions shared by the sources and operators. All use only built-in Spark functions."""
