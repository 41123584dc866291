"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents (or vectors) and returns a new
DataFrame with only the columns it documents, so further input columns,
whatever their names, never clash with its own. `queries.py` applies each
operator to a whole folder of tables.
"""
