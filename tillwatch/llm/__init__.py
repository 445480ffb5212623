"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Operators that add columns overwrite input columns of the same name
and preserve the rest. Intermediate tables are written to the folder set in ``spark.checkpoint.dir``;
wrap a job in :func:`tillwatch.workspace.releasing` to clean them up as soon as its output is written.
"""
