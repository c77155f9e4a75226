"""Preparing text corpora for training language models: filters, near-duplicates, models and packing."""
