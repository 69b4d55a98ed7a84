"""Column expressions. All except the Python UDFs run in Spark's generated code."""
