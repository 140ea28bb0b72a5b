"""Boosted-tree classifiers on MLlib: feature vectors, early stopping and fold ensembles."""
