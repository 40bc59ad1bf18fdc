"""Preparation of text corpora: deduplication, filtering, scoring and packing of documents."""
