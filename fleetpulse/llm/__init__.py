"""Operators for building language-model training data from a document table.

Each module holds one operator as functions on DataFrames, and the query that
applies it to a folder of tables. Nothing outside this subpackage uses it.
"""
