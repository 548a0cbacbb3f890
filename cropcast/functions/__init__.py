"""Column expressions: calendar, areas and safe statistics."""
