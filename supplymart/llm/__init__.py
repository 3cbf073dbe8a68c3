"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function of DataFrames with its own general
interface, and a ``run_*`` job taking ``(spark, source_dir)`` that applies it
to the whole intended table.  Nothing else in the package imports this one.
"""
