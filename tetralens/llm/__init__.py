"""Operators for preparing language model training data from a raw corpus.

Spark handles partitioning, aggregation and joins; each task processes batches of texts with NumPy.
Words and n-grams are represented as 64-bit hashes. Unless documented otherwise, each operator:

- takes a DataFrame with ``doc_id`` and ``text``, with no restrictions on other column names;
- treats null text as an empty string;
- processes each text in full, using about 30 times the text's size in memory;
- returns an empty DataFrame with the usual schema for empty input.
"""
