"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; see the
README of the repository for the list.
"""
