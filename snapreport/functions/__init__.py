"""Column expressions used by the report operators."""
