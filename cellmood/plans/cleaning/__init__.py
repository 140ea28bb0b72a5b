"""Cleaning jobs for individual raw tables: parsing, imputation, encoding, scaling and pruning."""
