"""Readers and writers for text deliveries, typed tables, job outputs and tables persisted across runs."""
