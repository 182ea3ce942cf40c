"""Intermediate results written to the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    Cuts the lineage: later jobs read the files, also after an executor that
    wrote them is gone. Every call takes a folder of its own.
    """
    path = f"{checkpoint_root(df.sparkSession)}/llm-{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


PLACE = ("part", "part_file", "part_row")


def with_place(df: DataFrame) -> DataFrame:
    """doc_id and text of rows read from Parquet files that Spark wrote, and the columns PLACE.

    Sorting by them gives back the order in which the rows were written; reading alone doesn't, as Spark deals
    files to tasks by size. The number of the part comes first, since names of parts from 100,000 on sort wrongly.
    """
    name = F.col("_metadata.file_name")
    return df.select("doc_id", "text", F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("int").alias("part"),
                     name.alias("part_file"), F.col("_metadata.row_index").alias("part_row"))
