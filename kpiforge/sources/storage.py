"""Where jobs write, and how they write without ever deleting anything.

All output lives under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), in a
sub-folder per input dataset. Writes are append-only:

* ``write_version`` writes a run's rows with its ``run_id`` and then the run's id to a table of finished
  runs; ``read_latest`` joins both and returns, per key, only the rows of the newest run. A rerun
  therefore replaces what readers see without removing the earlier files.
* ``append_new`` adds the rows that a table doesn't hold yet, so loading the same rows again changes nothing.
* ``write_once`` writes a folder only if no committed copy exists, which makes replayed
  micro-batches and repeated alert checks idempotent.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN = "run_id"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset (a local session, as in tests) a fresh folder is created and registered as
    the checkpoint folder; on a cluster an unset setting is an error, because a machine-local
    folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kpiforge-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` writes to the shared folder; returns that folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def dataset_dir(spark: SparkSession, data_dir: str) -> str:
    """Output folder for jobs over one input dataset, stable across reruns."""
    key = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/kpiforge/{key}"


def new_run_id() -> str:
    """A run id that sorts by creation time."""
    now = time.time()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now))
    return f"{stamp}{int(now * 1e6) % 1_000_000:06d}-{uuid.uuid4().hex[:6]}"


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_committed(spark: SparkSession, path: str) -> bool:
    return _fs_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_once(df: DataFrame, path: str, partition_cols: tuple[str, ...] = ()) -> bool:
    """Write ``df`` to ``path`` unless a committed copy is already there. Returns True if written."""
    spark = df.sparkSession
    if is_committed(spark, path):
        return False
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return True


def write_version(df: DataFrame, path: str, keys: tuple[str, ...] = (), folders: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a run of its own to the table at ``path``; returns the run's id.

    Rows go to ``rows/run_id=<id>``, in a folder per ``keys`` and ``folders``. The run replaces earlier ones for
    the ``keys`` it has, or altogether without them. It counts once its line, one per key, is in ``runs``, which is
    written last."""
    spark, run_id = df.sparkSession, new_run_id()
    folder = f"{path.rstrip('/')}/rows/{RUN}={run_id}"
    (df.write.partitionBy(*keys, *folders) if keys or folders else df.write).parquet(folder)
    done = spark.read.schema(df.schema).parquet(folder).select(*keys).distinct() if keys else spark.range(1).select()
    done.withColumn(RUN, F.lit(run_id)).coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/runs")
    return run_id


def has_version(spark: SparkSession, path: str) -> bool:
    """Whether a finished run of the table at ``path`` exists."""
    runs = f"{path.rstrip('/')}/runs"
    return _fs_exists(spark, runs) and not spark.read.schema(f"{RUN} string").parquet(runs).isEmpty()


def read_latest(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows of the newest finished run, for a table with keys of the newest run of each key.

    ``schema`` is needed where a table with keys may be empty."""
    runs, rows = (f"{path.rstrip('/')}/{part}" for part in ("runs", "rows"))
    finished = spark.read.parquet(runs)
    keys = [c for c in finished.columns if c != RUN]
    if not keys:
        newest = finished.agg(F.max(RUN)).first()[0]
        return (spark.read.schema(schema) if schema else spark.read).parquet(f"{rows}/{RUN}={newest}")
    newest = finished.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(F.max(RUN).alias("_newest"))
    stored = (spark.read.schema(T.StructType([*schema, T.StructField(RUN, T.StringType())])) if schema
              else spark.read).parquet(rows)
    current = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys], F.col(RUN) == F.col("_newest"))
    found = stored.join(newest, current, "left_semi").drop(RUN)
    return found.select(*schema.names) if schema else found


def append_new(rows: DataFrame, path: str, day: str) -> None:
    """Append the rows that the table at ``path`` doesn't hold yet, each once, in a folder per date ``day``.

    Rows count as equal when all columns are, NULL being equal to NULL, so a repeated or broken-off load
    adds only what is missing. Of the stored table only the dates between the first and last new one are read."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        first, last = rows.agg(F.min(day), F.max(day)).first()
        stored = spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
        rows = rows.subtract(stored.where(F.col(day).isNull() | F.col(day).between(first, last)))
    # Dates of any size: large ones go to several files, small ones share a task. Equal rows meet in one task, so
    # that repeated ones are found there and nothing is sent twice.
    columns = [day, *[c for c in rows.columns if c != day]]
    copy = F.row_number().over(Window.partitionBy(*columns).orderBy(day))
    (rows.repartitionByRange(*columns).withColumn("_copy", copy).where("_copy = 1").drop("_copy")
     .write.mode("append").partitionBy(day).parquet(path))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    return _fs_exists(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and continue from that copy.

    Used where several branches of a plan consume the same rows but would each recompute them from
    the raw tables (column pruning makes their plans differ, so Spark cannot reuse the shuffle). Each
    later read takes only the columns it needs. The copy also cuts the lineage, so a lost executor
    re-reads it instead of redoing the scans."""
    path = f"{shared_dir(df.sparkSession)}/kpiforge/work/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
