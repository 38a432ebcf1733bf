"""Column expressions on text, amounts and dates; no Python runs per row."""
