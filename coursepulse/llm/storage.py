"""Intermediate tables of multi-step jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursepulse.sources.workspace import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then start from files that survive a lost executor, and Spark
    plans their joins from the size of those files.
    """
    path = work_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
