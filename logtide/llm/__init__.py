"""Corpus preparation for language-model training: privacy, packing, deduplication, scoring.

Every operator takes and returns DataFrames; nothing else in the package imports this
subpackage.
"""
