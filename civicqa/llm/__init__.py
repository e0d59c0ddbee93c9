"""Operators for preparing text corpora and embeddings at scale.

Nothing else in the library imports this package.
"""
