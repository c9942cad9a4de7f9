"""Column-level functions: parsing, rounding, labels, projection and text."""
