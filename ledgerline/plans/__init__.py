"""Jobs bound to a folder of input tables: each takes ``(spark, tables_dir)``
and returns a DataFrame. Jobs that write keep their files in a fresh folder
below ``spark.checkpoint.dir``."""
