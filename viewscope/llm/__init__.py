"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents; ``jobs`` applies
them to a folder of tables.  Nothing else in the package imports this one.
"""
