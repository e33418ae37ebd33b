"""Operators that prepare text corpora and embeddings for model training.

Every module holds one operator with a general interface and one job of
``(spark, data_dir)`` that applies it to a whole table.  Nothing outside this
subpackage imports it.
"""
