"""Jobs and named queries over a folder of landed tables.

Each public function of the subpackages takes ``(spark, tables_dir, ...)``,
reads the tables it needs from ``tables_dir`` and returns a DataFrame. Jobs
that write (sinks, ledgers, streams) keep their output under a fresh folder
below the session's ``spark.checkpoint.dir`` and return what they stored.
"""
