"""Preparation of text corpora for language-model training, as Spark DataFrame jobs.

Each module holds one operator with a general interface over any table of ids
and texts, and the thin job that applies it to the corpus tables. Nothing in
the rest of the package depends on this one.
"""
