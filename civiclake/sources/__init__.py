"""Readers and writers for tables, CSV deliveries, reports and intermediate results."""
