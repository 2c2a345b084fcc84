"""Operators for preparing text corpora: filtering, deduplication, search, redaction and mixing."""
