"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id bigint, text
string`` and any other columns) and a job that applies it to the tables of a
folder. ``corpus_pipeline.py`` at the repository's top chains five of them.
"""
