"""Jobs: functions of ``(spark, data_dir)`` that read the telemetry tables kept
as ``<data_dir>/<name>.parquet`` and return the result as a DataFrame.

Batch jobs are lazy: nothing runs until the caller acts on the result.
Stream jobs run their streaming queries over all available input (in the
shared folder named by ``spark.checkpoint.dir``) and return the resulting
table read back as a batch.
"""
