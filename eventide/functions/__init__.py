"""Column expressions: time conversions, hashes, scalar helpers and user functions."""
