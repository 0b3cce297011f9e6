"""Named jobs over a folder of raw tables.

Every job is a function ``(spark, root) -> DataFrame`` where ``root`` holds
one Parquet table per raw source.  Jobs that write put their output below
the session's shared checkpoint folder.  Where a job's result can be stated
in SQL, the module ``<area>_sql`` beside the job module holds that SQL as a
constant ``<JOB>_SQL``; it reads the raw tables as views of the same names
and is used to test the job.
"""
