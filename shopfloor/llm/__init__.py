"""Operators that prepare text corpora for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions; the jobs
of ``(spark, data_dir)`` that apply them to the corpus tables are in ``jobs``.
"""
