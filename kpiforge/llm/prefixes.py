"""The tree of shared beginnings of conversations, and what it saves to process each of them once.

A node is a distinct sequence of first turns. Conversations are sorted by their turns and cut into shards, so
the conversations below a node stand side by side. Each shard takes them in runs of bounded size. In a run the
turns are numbered and the conversations put into a ternary search tree, middle ones first, which keeps it
balanced; one loop back over its nodes adds up what lies below each.

Only nodes that the neighbouring conversation outside the run shares can go on in another run. All sums are made
such that those of the runs add up: a node's text is subtracted from the saving where the node first occurs, a
leaf is counted where it occurs last. So these boundary nodes are merged by one aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.groups import BROADCAST_GROUPS
from kpiforge.sources.storage import materialize

#: Bytes of a turn's digest.
_TURN = 16
#: Conversations and bytes of digests in a run.
RUN_ROWS, RUN_BYTES = 50_000, 16 << 20
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, "
          + ", ".join(f"{name} long" for name in _SUMS) + ", ends_sha256 string, ends string")


class _Tree:
    """A ternary search tree over sequences of turn numbers. A node has one turn; ``down`` leads to the turns that
    may follow it, ``less`` and ``more`` to its siblings. Node 0 stands for no turns."""

    def __init__(self):
        self.turn, self.less, self.more, self.down, self.parent = [0], [0], [0], [0], [0]

    def insert(self, turns: list[int]) -> list[int]:
        """The nodes of a sequence, from the root on."""
        turn, less, more, down = self.turn, self.less, self.more, self.down
        path, node = [0], 0
        for wanted in turns:
            links, at = down, node
            while (found := links[at]) and turn[found] != wanted:
                links, at = (less if wanted < turn[found] else more), found
            if not found:
                found = links[at] = len(turn)
                turn.append(wanted)
                for own in (less, more, down):
                    own.append(0)
                self.parent.append(node)
            node = found
            path.append(node)
        return path


def middle_first(count: int) -> Iterator[int]:
    """0 to ``count - 1``: the middle one, then the middles of both halves, and so on."""
    ranges = [(0, count)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _shared(one: bytes | None, other: bytes | None) -> int:
    """How many first turns two conversations share; -1 when there is none on one side."""
    if one is None or other is None:
        return -1
    size = min(len(one), len(other)) // _TURN
    a, b = (np.frombuffer(path, dtype=np.uint8)[:size * _TURN].reshape(-1, _TURN) for path in (one, other))
    apart = np.flatnonzero((a != b).any(axis=1))
    return int(apart[0]) if len(apart) else size


def _run_nodes(paths: list[bytes], ids: np.ndarray, sizes: list[np.ndarray], before: bytes | None,
               after: bytes | None) -> pa.RecordBatch:
    """Nodes of a run of sorted conversations, whose neighbours outside are ``before`` and ``after``."""
    first = [at for at, path in enumerate(paths) if not at or path != paths[at - 1]]
    ends = [*first[1:], len(paths)]
    turns = b"".join(paths[at] for at in first)
    number = np.unique(np.frombuffer(turns, dtype=f"V{_TURN}"), return_inverse=True)[1].tolist() if turns else []
    bounds = np.append(0, np.cumsum([len(paths[at]) // _TURN for at in first])).tolist()
    tree, routes = _Tree(), [None] * len(first)
    for at in middle_first(len(first)):
        routes[at] = tree.insert(number[bounds[at]:bounds[at + 1]])
    count = len(tree.turn)
    depth, size, stop, members = ([0] * count for _ in range(4))
    smallest = [np.iinfo(np.int64).max] * count
    for at, route in enumerate(routes):
        node = route[-1]
        stop[node] = at + 1
        members[node] = ends[at] - first[at]
        smallest[node] = int(ids[first[at]])
        for level, (node, own) in enumerate(zip(route[1:], sizes[first[at]].tolist()), 1):
            depth[node], size[node] = level, own
    # Boundary nodes: those of the first route that `before` shares and those of the last one that `after` shares.
    earlier = set(routes[0][:_shared(before, paths[0]) + 1])
    later = set(routes[-1][:_shared(paths[-1], after) + 1])
    keys, parents = {}, tree.parent
    for route, path in ((routes[0], paths[0]), (routes[-1], paths[-1])):
        digest = hashlib.md5()
        for level, node in enumerate(route):
            digest.update(path[_TURN * (level - 1):_TURN * level] if level else b"")
            if node in earlier or node in later:
                keys[node] = digest.copy().digest()
    children, below, leaves, saved = ([0] * count for _ in range(4))
    # A node is numbered after its parent, so going back every node is complete when it comes up.
    for node in range(count - 1, -1, -1):
        leaves[node] += not below[node] and node not in later
        saved[node] += size[node] * (members[node] - (node not in earlier))
        if node:
            parent = parents[node]
            below[parent] += 1
            children[parent] += node not in earlier
            members[parent] += members[node]
            smallest[parent] = min(smallest[parent], smallest[node])
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    digests, texts = [None] * count, [None] * count
    for node in range(count):
        at = stop[node] - 1
        own = ",".join(map(str, ids[first[at]:ends[at]].tolist())) if at >= 0 else ""
        if node in keys and ((at == 0 and paths[0] == before) or (at == len(first) - 1 and paths[-1] == after)):
            texts[node] = own  # goes on in another run
        elif own or node not in keys:
            digests[node] = hashlib.sha256(own.encode()).hexdigest()
    known = [None if node == 0 or parents[node] in keys else smallest[parents[node]] for node in range(count)]
    above = [keys.get(parents[node]) if node else None for node in range(count)]
    columns = [pa.array([keys.get(node) for node in range(count)], pa.binary()), pa.array(above, pa.binary()),
               *[pa.array(values, pa.int64()) for values in (depth, smallest, known, members, children, leaves, saved)],
               pa.array(digests, pa.string()), pa.array(texts, pa.string())]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _NODES.split(", ")])


def _shard_nodes(rows: int, most_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all shards of a partition, each a sequence of sorted conversations."""
    shard = before = None
    held: list[tuple] = []
    held_bytes = 0

    def run(after):
        paths, ids, sizes = zip(*held)
        return _run_nodes(list(paths), np.array(ids), list(sizes), before, after)

    for batch in batches:
        values = batch["sizes"].flatten().to_numpy()
        offsets = batch["sizes"].offsets.to_numpy() - batch["sizes"].offsets[0].as_py()
        for at, (own, path, key, first, last) in enumerate(zip(*(batch[c].to_pylist() for c in (
                "shard", "path", "conv_id", "before", "after")))):
            if held and (own != shard or len(held) >= rows or held_bytes >= most_bytes):
                yield run(path if own == shard else next_shard)
                before, held, held_bytes = held[-1][0], [], 0
            if own != shard:
                shard, before = own, first
            next_shard = last
            held.append((path, key, values[offsets[at]:offsets[at + 1]]))
            held_bytes += len(path)
    if held:
        yield run(next_shard)


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each node, which come in order, joined by commas."""
    node, digest = None, None
    for batch in batches:
        for own, text in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if own == node:
                digest.update(b"," + text.encode())
                continue
            if node is not None:
                yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "whole"])
            node, digest = own, hashlib.sha256(text.encode())
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "whole"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All distinct beginnings of conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name further ``conv_id``
    without turns. A conversation's turns are ordered by ``turn``, null first; those with equal ``turn`` come in a
    fixed order. A null role or text is empty, and repeated rows are turns of their own. Rows without ``conv_id`` belong to no conversation.
    Other columns are not read.

    One row per node: ``conv_id`` (the smallest member), ``depth`` in turns, ``parent_conv_id`` (the parent's
    ``conv_id``, null for the root), ``n_convs`` (members: conversations that begin so), ``n_children``, ``n_leaves``
    (nodes without children from here down), ``saved_tokens`` (bytes saved from here down when each node's last text
    is processed once) and ``ends_sha256`` (digest of the members that end here, in order, joined by commas). No
    conversations give no rows.

    A conversation's turns come together in one row as digests of 16 bytes; texts don't move. The members that
    end at one node are hashed in order, so the ids of equal conversations pass through one task as a stream."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text)))
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"),
                                                     F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    paths = (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), "")).alias("path"),
                     F.transform("turns", lambda t: t["size"]).alias("sizes")))
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded = materialize(paths.repartitionByRange(parts, "path", "conv_id").withColumn("shard", F.spark_partition_id()))
    # One row per shard: its neighbours are the last conversation before it and the first one after it.
    in_order = Window.orderBy("shard")
    neighbours = sharded.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high")).select(
        "shard", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after"))
    # Sorted after the join, as Spark drops the order of a join's inputs.
    nodes = materialize(sharded.repartition(parts, "shard").join(F.broadcast(neighbours), "shard")
                        .sortWithinPartitions("shard", "path", "conv_id")
                        .select("shard", "path", "conv_id", "sizes", "before", "after")
                        .mapInArrow(partial(_shard_nodes, RUN_ROWS, RUN_BYTES), _NODES))
    inner, boundary = nodes.where("node is null"), nodes.where("node is not null")
    pieces = boundary.where("ends is not null").select(
        "node", F.split_part("ends", F.lit(","), F.lit(1)).cast("long").alias("first"), "ends")
    whole = pieces.repartition(parts, "node").sortWithinPartitions("node", "first").select("node", "ends").mapInArrow(_joined_digests, "node binary, whole string")
    merged = materialize(
        boundary.groupBy("node").agg(
            F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
            F.max("parent_conv_id").alias("parent_conv_id"), *[F.sum(name).alias(name) for name in _SUMS],
            F.max("ends_sha256").alias("ends_sha256"))
        .join(whole, "node", "left")
        .withColumn("ends_sha256", F.coalesce("whole", "ends_sha256", F.lit(hashlib.sha256().hexdigest()))).drop("whole"))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("_parent_conv"))
    few = merged.count() <= BROADCAST_GROUPS
    return (inner.drop("ends").unionByName(merged).join(F.broadcast(parents) if few else parents, "parent", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "_parent_conv").alias("parent_conv_id"), *_SUMS, "ends_sha256"))
