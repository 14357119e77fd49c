"""Operators for preparing text corpora: deduplication, filtering, redaction, scoring and mixing."""
