"""Preparing text corpora for language models.

Operators for documents, web pages and vectors: archives, URL rules, language
identification, duplicate lines, passages and documents, benchmark leaks,
toxicity, source mixing and nearest neighbours. ``jobs`` runs each on a folder
of tables. Nothing else in the library depends on this package.
"""
