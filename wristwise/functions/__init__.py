"""Column expressions: row-level rules that run inside Spark's generated code."""
