"""Ready-made jobs over the standard tables of a data folder.

Every job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (``<name>.parquet`` per table).  Jobs that
run a stream or write files do so under a fresh folder below the session's
``spark.checkpoint.dir`` and return what they wrote, read back.

Where a job's result can be stated in plain SQL, the statement sits beside it
as a ``*_SQL`` constant over the same tables; the tests compare the two.
"""
