"""Preparation of training text for language models: filters, deduplication, mixing, tokens, shards."""
