"""Names in a folder, asked of the file system that Spark uses for it."""

from __future__ import annotations

from pyspark.sql import SparkSession


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in ``folder``, in order; none where it doesn't exist."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in system.listStatus(path)) if system.exists(path) else []
