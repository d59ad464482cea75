"""Readers and writers for extracts, CSV deliveries, stored tables and SQL databases."""
