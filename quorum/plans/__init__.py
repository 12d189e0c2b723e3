"""The jobs and reports.

Every job has two forms: a function of DataFrames (decoded logs in, result out), named
for what it computes, and a ``*_from_tables(spark, tables_dir)`` form that reads the
exported topics from a folder and runs it end to end.
"""
