"""Preparation of text corpora for training language models.

Each module holds one operator: functions from DataFrames (or a folder of
them) to a DataFrame, and a ``*_job(spark, folder)`` that applies it to the
tables of a folder.  Nothing else in the library imports this package.
"""
