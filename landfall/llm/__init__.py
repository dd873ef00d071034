"""Cleaning, scoring and encoding of text collections for language-model training."""
