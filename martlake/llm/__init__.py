"""Preparing text corpora for language models: scoring, deduplication, mixing, formatting and packing.

Each module holds one operator over DataFrames. Nothing else in the library
imports this subpackage.
"""
