"""Readers and writers for input tables, raw CSV deliveries, persisted tables and submissions."""
