"""Work on groups of rows of any size: blocks of bounded size, components of links.

A group may hold a large share of all rows, so it never goes to one task. :func:`pair_blocks` deals
its rows to blocks and sends every two blocks to a task of their own, so that each pair of rows still
meets. :func:`whole_groups` hands such bounded groups to NumPy code, and :func:`connected_components`
joins the links that come out, over the whole cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.sources.storage import ensure_checkpoint_dir, materialize

#: Large groups up to this number are sent to all tasks; more are joined by a shuffle.
BROADCAST_GROUPS = 100_000


def numbered(rows: DataFrame) -> DataFrame:
    """A written copy of ``rows`` with a number of its own for each in ``_row``, to group and join by where ids
    can be null or repeated."""
    return materialize(rows.withColumn("_row", F.monotonically_increasing_id()))


def placed(rows: DataFrame) -> DataFrame:
    """``doc``, a struct of all columns, and ``_row``, which tells the rows apart: their places in the files that they
    are read from, or in those of a written copy when they come from elsewhere."""
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    doc = F.struct(*[F.col(f"`{name}`") for name in rows.columns]).alias("doc")
    try:
        return rows.select(place.alias("_row"), doc)
    except AnalysisException:
        return materialize(rows).select(place.alias("_row"), doc)


def pair_blocks(rows: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """Repeat rows so that every two rows with the same ``group`` meet in one ``(group, low, high)``,
    of which none holds much more than ``2 * size`` rows. ``rows`` is read twice."""
    large = (rows.groupBy(group).count().where(F.col("count") > size)
             .select(group, F.ceil(F.col("count") / size).cast("int").alias("_blocks")).checkpoint())
    few = large.count() <= BROADCAST_GROUPS
    blocks = F.coalesce("_blocks", F.lit(1))
    own = F.pmod(F.xxhash64(F.lit(7), member), blocks).cast("int")
    return (rows.join(F.broadcast(large) if few else large, group, "left")
            .withColumns({"_own": own, "_other": F.explode(F.sequence(F.lit(0), blocks - 1))})
            .withColumns({"low": F.least("_own", "_other"), "high": F.greatest("_own", "_other")})
            .drop("_blocks", "_own", "_other"))


def together(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal keys side by side in one partition, as :func:`whole_groups` needs them."""
    count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(count, *keys).sortWithinPartitions(*keys)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...], rows: int = 20_000,
                 most_bytes: int = 16 << 20) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold only complete groups, and the bounds of the groups in each. A table has about
    ``rows`` rows or ``most_bytes`` at most, unless one group has more."""
    held: list[pa.RecordBatch] = []
    count = size = 0
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            held.append(part)
            count, size = count + len(part), size + part.nbytes
            if count >= rows or size >= most_bytes:
                table = pa.Table.from_batches(held)
                bounds = _bounds(table, keys)
                if len(bounds) > 2:
                    yield table.slice(0, bounds[-2]), bounds[:-1]
                    rest = table.slice(bounds[-2])
                    held = rest.combine_chunks().to_batches()
                    count, size = len(rest), sum(b.nbytes for b in held)
    if count:
        table = pa.Table.from_batches(held)
        yield table, _bounds(table, keys)


def _bounds(table: pa.Table, keys: tuple[str, ...]) -> np.ndarray:
    fresh = np.zeros(max(len(table) - 1, 0), dtype=bool)
    for key in keys:
        column = table[key].combine_chunks()
        fresh |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(fresh) + 1, [len(table)]])


def roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest member of the component of each of ``count`` nodes linked by ``left`` - ``right``."""
    label = np.arange(count)
    while len(left):
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            break
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (``a``, ``b``).

    Alternates the large-star and small-star steps of Kiveris et al. (2014): each id is tied to the
    smallest id among its neighbours until nothing changes. Only minima are taken per id, so an id
    with very many links is no burden. Ids linked to nothing else are left out."""
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("u <> v").distinct().checkpoint())
    state = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (large.join(low, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("u").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct().checkpoint())
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", F.lit(1), "u"))).first()
    return tuple(row)
