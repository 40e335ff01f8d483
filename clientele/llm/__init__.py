"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames and, below it, the job that applies
the operator to a folder's table. Operators take and return DataFrames, keep
their intermediate tables in the session's shared checkpoint folder, and never
need columns beyond those that they name.
"""
