"""Operators that prepare language-model training data: search, deduplication, mixing, packing, scoring."""
