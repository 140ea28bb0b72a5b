"""Dataset splitting, model training and evaluation, and subscriber scoring."""
