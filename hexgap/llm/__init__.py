"""Preparing text and vectors for training language models, as Spark jobs.

Each operator takes DataFrames and returns a DataFrame; ``queries`` holds the
jobs over a folder of named tables. Spark partitions, shuffles and joins the
work; tasks handle one Arrow batch of rows at a time.
"""
