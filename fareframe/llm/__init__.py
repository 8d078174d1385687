"""Operators that prepare text corpora for language-model training.

Every module holds one operator: a function from DataFrames to DataFrames that
works on whole texts and spreads its work over the cluster. ``words`` and
``stored`` hold what several of them share.
"""
