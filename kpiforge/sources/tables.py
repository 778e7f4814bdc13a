"""Table readers.

``read_table`` reads ``<data_dir>/<name>.parquet`` with the declared schema, so Catalyst can push
filters and column pruning into the Parquet scan. ``read_csv`` covers headed CSV exports with a
``,`` or ``;`` separator and parsed timestamps; ``read_exports`` also takes columns in any order and keeps
lines that don't fit apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.functions.columns import ntz_literal
from kpiforge.sources.schemas import SCHEMAS
from kpiforge.sources.storage import materialize


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its explicit schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def latest_time(*logs: DataFrame, now: dt.datetime | None = None) -> dt.datetime | None:
    """The latest ``time`` in any of ``logs``; None when there is none.

    Looks at the last day before ``now`` (default: this moment) and later, then at ranges eight times as
    long each. The range reaches the scan, which skips older files by their statistics, so a log that is
    still written costs a look at its last day."""
    now = now or dt.datetime.now()
    for days in (1, 8, 64, 512, 4096, None):
        start = now - dt.timedelta(days=days) if days else dt.datetime(1, 1, 1)
        found = [log.where(F.col("time") >= ntz_literal(start)).agg(F.max("time")).first()[0] for log in logs]
        if any(found):
            return max(filter(None, found))
    return None


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
             timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Read a headed CSV file (or folder of files) with an explicit schema.

    Timestamp columns of the schema are parsed with ``timestamp_format``; malformed rows become
    NULL fields rather than failing the job. Spaces around values are kept: keys such as customer
    codes that differ only by a trailing space stay distinct.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("sep", sep)
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampFormat", timestamp_format)
            .option("timestampNTZFormat", timestamp_format)
            .csv(path))


#: What the parser puts where there is nothing between two separators, so that it differs from a quoted empty field.
_NO_FIELD = "\0no field\0"


def read_exports(spark: SparkSession, path: str, schema: T.StructType, folder: str, sep: str = ";") -> tuple[DataFrame, DataFrame]:
    """Rows of the headed text files below ``path``, and the lines that don't fit.

    Column ``folder`` of ``schema`` comes from the files' folders (``<folder>=<value>``), the others from the column of
    that name in each file's own header, wherever it stands; a file without it has NULL there. An empty field is NULL,
    a quoted empty one an empty string. Quoted text keeps every character, line breaks too; a quote in it is doubled.

    A line with a value that isn't of its column's type, or with more fields than the header, is left out of the
    rows and returned whole in the second table, as ``folder`` and its ``fields`` by column name. One that ends early
    has NULL in the columns left.
    A file is read by one task, so large exports should come in several."""
    fields = [field for field in schema if field.name != folder]
    # One more than known columns may stand in a file; what is beyond counts as a field too many.
    cells = [f"_{n}" for n in range(2 * len(fields) + 1)]
    text = T.StructType([T.StructField(name, T.StringType()) for name in [*cells, "_bad", folder]])
    lines = (spark.read.schema(text).option("columnNameOfCorruptRecord", "_bad").option("sep", sep).option("lineSep", "\n")
             .option("multiLine", True).option("quote", '"').option("escape", '"').option("nullValue", _NO_FIELD)
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    # Written once, so that the first line of each file is the same one whenever it is looked up.
    numbered = materialize(lines.select(folder, F.array(*cells).alias("cells"), F.col("_metadata.file_path").alias("file"),
                                        F.monotonically_increasing_id().alias("line")))
    headers = numbered.groupBy("file").agg(F.min("line").alias("first"), F.min_by("cells", "line").alias("header"))
    body = numbered.join(F.broadcast(headers), "file").where(F.col("line") > F.col("first"))
    names = F.filter("header", lambda name: name.isNotNull())
    by_name = body.select(folder, "cells", F.map_from_arrays(names, F.slice("cells", 1, F.size(names))).alias("fields"),
                          F.exists(F.slice("cells", F.size(names) + 1, len(cells)), lambda cell: cell.isNotNull()).alias("_more"))
    typed = {field.name: F.try_element_at("fields", F.lit(field.name)).try_cast(field.dataType) for field in fields}
    misfit = F.col("_more")
    for name, value in typed.items():
        misfit = misfit | (value.isNull() & F.try_element_at("fields", F.lit(name)).isNotNull())
    checked = by_name.withColumn("_misfit", misfit)
    rows = checked.where("not _misfit").select(*[F.col(folder) if f.name == folder else typed[f.name].alias(f.name) for f in schema])
    return rows, checked.where("_misfit").select(folder, "fields")
