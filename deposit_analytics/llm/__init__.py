"""Preparation of text corpora for language-model training, as Spark jobs.

Each module is one operation on a table of documents or web pages; ``jobs``
holds one function per registered query. Nothing outside this package
imports it.
"""
