"""Reusable DataFrame operators that take column names as arguments and never read raw tables."""
