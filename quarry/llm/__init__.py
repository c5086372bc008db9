"""Operators for preparing text corpora: deduplication, scans, scoring, tokenising, packing."""
