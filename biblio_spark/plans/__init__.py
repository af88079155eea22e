"""Jobs: each reads the stored tables it needs from a folder, runs the operators and writes or returns the result.

Every job function takes ``(spark, base_dir)``, where ``base_dir`` holds the
input tables as ``<name>.parquet``, plus optional keyword parameters.
"""
