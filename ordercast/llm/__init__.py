"""Preparing text corpora for language-model training: filters, deduplication, mixing, encoding.

``jobs`` binds the operators to stored tables; every other module holds one operator.
"""
