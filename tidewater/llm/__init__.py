"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general ``DataFrame`` interface and the query
that applies it to a whole table of a data folder: packing, pseudonyms, near-duplicate
joins, toxicity, secret scans, paragraph sketches, BPE encoding, quality rules,
language identification and page text.
"""
