"""Operators that prepare text and chat data for training language models.

One module per operator. Each has a general DataFrame interface and one
job function taking ``(spark, data_dir)`` that applies it to a stored table.
"""
