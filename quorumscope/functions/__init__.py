"""Column expressions composed of Spark built-in functions, so they benefit from codegen."""
