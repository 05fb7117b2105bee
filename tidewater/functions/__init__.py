"""Column functions and persistent SQL functions."""
