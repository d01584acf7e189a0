"""Jobs: each reads the landing tables from a folder, runs operators, and
stores its result where the job's purpose says so.

Every job takes ``(spark, tables_dir)`` plus optional parameters and returns
a DataFrame.  Jobs that store a table return the stored table read back.
Where a job's result can be stated in plain SQL, a DuckDB query over the
same tables sits beside it as a module constant ending in ``_SQL``; the tests
run both and compare.
"""
