"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to whole tables. Nothing else in the library depends on this package.
"""
