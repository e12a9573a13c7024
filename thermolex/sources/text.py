"""Delivered text files read as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a file or folder of text files: ``file_name, line``.

    Spark's text source splits on ``\\n``, ``\\r\\n`` and ``\\r``, drops the line
    terminator and splits large files across tasks, so a single huge file does not
    end up in one task.
    """
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
