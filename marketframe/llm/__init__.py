"""Preparing a text corpus for model training, as Spark jobs.

Every operator takes a DataFrame and returns one; ``jobs`` applies them to the
tables of a data folder. Nothing outside this package imports it.
"""
