"""Spark pipelines for subscriber-satisfaction features and scores from mobile-network exports."""

__version__ = "0.1.0"
