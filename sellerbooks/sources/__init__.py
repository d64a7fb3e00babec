"""Typed readers of the landed tables, and the warehouse writer."""
