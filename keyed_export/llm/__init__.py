"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface on DataFrames and,
next to it, a job that applies it to a folder of tables.  Nothing outside
this subpackage imports it.
"""
