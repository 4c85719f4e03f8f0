"""Operators for preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames. They share
these rules: a null text counts as an empty one, every row of the input is
worked on whole, and columns an operator doesn't need may have any name.
"""
