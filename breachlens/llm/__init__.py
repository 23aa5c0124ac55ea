"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own parameters and results, and a thin
job of (spark, base_dir) that applies it to a whole table under that folder.
"""
