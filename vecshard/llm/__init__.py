"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and, at its end, the job
that runs it over the ``documents`` table of a folder. Nothing else in the library
imports this package.
"""
