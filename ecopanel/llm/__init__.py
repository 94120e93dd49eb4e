"""Preparation of text corpora for language-model training, on Spark DataFrames.

Each module is one operator over a table of documents, pages or vectors; ``jobs`` applies
them to stored tables.  Words are maximal runs of characters other than space and the ASCII
control characters 9 to 13, everywhere in this package.
"""
