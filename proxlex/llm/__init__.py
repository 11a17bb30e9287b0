"""Operators for preparing language-model training text: cleaning, deduplication, filtering, tokens."""
