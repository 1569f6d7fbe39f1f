"""Operators that prepare text, vectors and web pages for training language models.

Each module holds one operator as plain functions on DataFrames; ``queries``
applies them to a folder of tables.
"""
