"""Column expressions: money, local time and text formatting."""
