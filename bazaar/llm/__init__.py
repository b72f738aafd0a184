"""Preparing text corpora for model training: de-duplication, filtering, sharding and packing.

Every operator takes DataFrames and column names and returns a DataFrame.  The
ready-made jobs over a folder of tables are in :mod:`bazaar.llm.queries`.
"""
