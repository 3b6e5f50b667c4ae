"""Ready-made jobs: load a folder of tables, run an operator with the standard
run configuration, publish what it writes and return its result DataFrame.

Every job has the signature ``job(spark, base_dir) -> DataFrame``. Where a
job's result can be stated in SQL, the statement is a module constant named
``<WHAT>_SQL`` beside the job, written for DuckDB with each table registered
as a view under its own name.
"""
