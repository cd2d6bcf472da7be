"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own interface, and the query that
applies it to the tables of a corpus folder.
"""
