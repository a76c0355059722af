"""Operators for preparing text corpora: filtering, deduplication, decontamination, tokenising and packing."""
