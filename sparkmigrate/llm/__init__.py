"""Preparation of text corpora for language-model training.

Every module holds one operator over DataFrames: similarity joins and deduplication, classifiers
for toxicity, personal data and secrets, nearest-neighbour search, list filters, token files and
sequence packing. Nothing else in the library depends on this subpackage.
"""
