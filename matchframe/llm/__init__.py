"""Corpus preparation for language-model training: extraction, filtering, deduplication, tokenisation and packing.

Nothing else in the library depends on this subpackage.
"""
