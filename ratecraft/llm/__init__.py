"""Operators for preparing language-model training data.

Each module holds one operator with its own interface and, below it, the job
that applies it to a whole table and returns compact, checkable columns.
Nothing else in the library imports this package.
"""
