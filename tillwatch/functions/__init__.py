"""Column expressions that use only Spark built-in functions and accept a Column or a column name."""
