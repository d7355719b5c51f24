"""Readers: the store's listing and content tables, and CSV files on disk."""
