"""Operators for preparing language-model training data on Spark.

Every operator takes DataFrames and returns DataFrames.  :mod:`pagemill.llm.queries`
applies them to stored tables.
"""
