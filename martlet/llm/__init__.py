"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns a DataFrame; ``queries`` holds the ready
jobs over a folder of tables. Texts cross into Python as Arrow batches, which ``arrays``
reads as numpy arrays of bytes, so no operator loops over the words of a text.
"""
