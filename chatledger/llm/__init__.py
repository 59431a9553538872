"""Preparing text corpora for language model training: extraction, filtering, deduplication, tokenization.

The rest of the library doesn't depend on this package.
"""
