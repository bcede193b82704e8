"""Column functions: JSON field decoding and exact decimal averages."""
