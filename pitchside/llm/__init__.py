"""Operators that prepare training text: archives, filters, deduplication, packing."""
