"""Preparation of text corpora for language-model training.

Every module holds one operator over a table of documents (or vectors) and
the job that runs it over a folder of tables.
"""
