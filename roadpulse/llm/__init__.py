"""Preparing text corpora for language-model training: cleaning, deduplicating, mixing and sharding documents.

Every operator takes DataFrames and returns DataFrames. ``queries`` holds them as functions
``(spark, data_dir) -> DataFrame`` over the tables ``documents``, ``pages``, ``labels`` and
``benchmark`` of a data folder.
"""
