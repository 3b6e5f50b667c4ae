"""Preparing text corpora for training language models: filtering, deduplication, redaction, formatting, sharding.

Each module holds one operator on DataFrames and a ready-made job that applies
it to the tables of a folder. Unless a docstring says otherwise, operators read
whole texts, take NULL as an empty text, ignore columns they do not need and
return an empty table for an empty one.
"""
