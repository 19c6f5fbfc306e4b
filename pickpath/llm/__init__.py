"""Preparation of language-model training data: filtering, deduplication, mixing, encoding and search.

Nothing else in the library imports this subpackage.
"""
