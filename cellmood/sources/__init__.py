"""Readers and writers for raw tables, delimited text, saved matrices, scores and keyed tables."""
