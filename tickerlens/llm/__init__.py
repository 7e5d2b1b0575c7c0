"""Preparing text for language-model training: filtering, deduplication, scoring, tokenizing and packing."""
