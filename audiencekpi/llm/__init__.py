"""Operators for preparing text corpora at scale: filtering, deduplication, extraction, search, tokens."""
