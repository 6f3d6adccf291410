"""Operators that prepare training text: filters, scores, de-duplication, mixing and sharding."""
