"""Column expressions shared by the operators. All are native Spark
expressions, so they stay inside whole-stage code generation."""
