"""Preparation of text corpora for language-model training: quality, near-duplicates, tokens, packing."""
