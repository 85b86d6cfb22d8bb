"""Reusable relational operators that take and return DataFrames."""
