"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; ``queries`` holds ready-made jobs
over a folder of tables. Nothing else in the library imports this package.
"""
