"""Operators that prepare text for training language models: filters, deduplication, masking and encoding."""
