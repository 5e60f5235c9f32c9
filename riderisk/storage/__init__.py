"""Domain-independent storage utilities for files, persistent tables and scratch tables."""
