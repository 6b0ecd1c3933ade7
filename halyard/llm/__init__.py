"""Operators for preparing text corpora: de-duplication, search, privacy, tokens."""
