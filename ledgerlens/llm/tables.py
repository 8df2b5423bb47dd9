"""Intermediate tables that several joins read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ledgerlens.session import run_folder


def stored_by(rows: DataFrame, column: str, label: str) -> DataFrame:
    """Write rows bucketed by ``column`` below the shared checkpoint folder and read them back.

    Joins on that column then leave these rows where they are, which matters if they hold texts.
    """
    spark = rows.sparkSession
    name = f"{label}_{uuid.uuid4().hex}"
    (rows.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), column)
     .option("path", run_folder(spark, f"stage/{label}")).option("compression", "zstd").saveAsTable(name))
    return spark.table(name)


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``rows`` has a column of that name, in any case."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
