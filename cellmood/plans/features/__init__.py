"""Jobs that build subscriber-month feature matrices from raw tables for model training."""
