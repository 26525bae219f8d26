"""Preparing text and vectors for language-model training."""
