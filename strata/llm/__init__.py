"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface, and the job that
runs it over a data folder's own table.  Models, counts and searches are
Spark jobs; NumPy, Arrow and compression libraries only work inside tasks.
"""
