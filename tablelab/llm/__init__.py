"""Preparation of text and embedding corpora for model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them
to whole tables.  Nothing else in the library imports this subpackage.
"""
