"""Operators that prepare text, web pages and embeddings for language model training.

Spark handles partitioning and shuffles; each task processes Arrow batches with NumPy. No
other part of the library imports this package.
"""
