"""Operators that prepare text for training language models: archives, cleaning, deduplication, tokens, shards."""
