"""Operators that turn a raw text corpus into training data for language models.

Each module holds one operator: a function on DataFrames with its own
parameters, and next to it the job that runs it over the corpus tables of a
folder. Nothing outside this subpackage imports it.
"""
