"""Operators for preparing text corpora: scoring, deduplication, filtering, mixing and packing."""
