"""Readers and writers for raw tables, CSV exports, published tables and intermediate results."""
