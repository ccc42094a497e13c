"""Operators for preparing text corpora for language-model training.

Quality, toxicity and language filters, near-duplicate and benchmark checks,
tokenisation, sharding and record output, each a function from DataFrames to a
DataFrame. Jobs that read the tables of a data folder are in ``queries``.
"""
