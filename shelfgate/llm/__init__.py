"""Corpus preprocessing for language model training. Nothing else in shelfgate imports this package.

All operators process texts without truncation and treat null text as an empty string. Operators
that add columns return one row per input row, including duplicates, and preserve the other
columns; an input column with the same name as an output column is overwritten. Empty input
produces an empty result with the usual schema.
"""
