"""Ingest trip and collision source files into the warehouse and read the resulting tables."""
