"""Preparation of text corpora for language-model training.

Every operator takes DataFrames with a ``doc_id`` and a ``text`` column (or the
columns it names) and returns a DataFrame.  Texts are processed whole.
"""
