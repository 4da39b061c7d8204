"""Operators that prepare large text collections for training language models.

Every operator takes a table of documents as a DataFrame and returns a DataFrame.
Only the named id and text columns are read, so other columns may have any name.
"""
