"""Reports and learned views over the derived tables."""
