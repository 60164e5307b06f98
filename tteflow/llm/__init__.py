"""Preparing text corpora for model training: cleaning, mixing, scoring, sharding.

Every module holds one operator that takes and returns Spark DataFrames and
covers whole texts.  ``jobs`` applies the operators to a folder of Parquet
tables.
"""
