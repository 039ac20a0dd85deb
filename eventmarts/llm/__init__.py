"""Operators that prepare large text corpora for training language models.

Every operator takes DataFrames and returns a DataFrame; each module also has a
job `job(spark, tables_dir)` that applies the operator to a whole table.
"""
