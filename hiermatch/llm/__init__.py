"""Operators that prepare text corpora for language-model training, each a Spark job over whole tables.

They share one convention for odd rows: a null text is an empty text, repeated rows are separate
rows, and columns an operator does not use are ignored (or carried along where it returns the
input's own columns).
"""
