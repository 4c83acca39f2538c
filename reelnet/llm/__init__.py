"""Preparation of large text collections for language-model training."""
