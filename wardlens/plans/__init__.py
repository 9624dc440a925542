"""Named jobs that apply the operators to the tables in a data directory.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``warehouse``, the output directory, which defaults to a new directory under the cluster's
``spark.checkpoint.dir``.
"""
