"""Operators that prepare text corpora for training: deduplication, filtering, tokens and shards."""
