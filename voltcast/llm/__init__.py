"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames, with a ``run_*``
function that applies it to the tables of a data folder.
"""
