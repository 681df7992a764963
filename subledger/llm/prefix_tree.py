"""Prefix tree of conversations: which openings they share, and what sharing them saves.

Conversations are sorted by the digests of their turns, so all that start alike
stand side by side. Every prefix of every conversation then finds its members by
itself: over the common lengths of neighbours, a sparse table of range minima lets
it search left and right for the last neighbour that still shares it.

The sorted rows are cut into blocks, one task each. Conversations that are equal may
spread over many blocks. Only prefixes that cross a cut have members in several
blocks; they are named by the block they begin in, and their parts are added up.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.operators.fx import bounded_broadcast
from subledger.session import new_work_dir
from subledger.storage import materialize

DIGEST = 16
TURNS_PER_BLOCK = 50_000
ADDED_UP = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
NODE = ("node_block int, depth long, conv_id long, parent_block int, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_bytes long, block int, ends string")


def turn_sequences(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``sequence`` (16 bytes a turn), ``sizes`` (UTF-8 bytes a turn) of every conversation."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role), F.concat(role, text)).cast("binary"), 256), 1, 2 * DIGEST)
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    grouped = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
    found = grouped.select("conv_id", F.unhex(F.array_join("_turns.digest", "")).alias("sequence"), F.col("_turns.size").alias("sizes"))
    if conv_ids is None:
        return found
    return (conv_ids.select("conv_id").where("conv_id is not null").distinct().join(found, "conv_id", "left")
            .select("conv_id", F.coalesce("sequence", F.lit(b"")).alias("sequence"), F.coalesce("sizes", F.array().cast("array<long>")).alias("sizes")))


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two sequences have in common at their start."""
    most = min(len(a), len(b)) // DIGEST
    if a[:most * DIGEST] == b[:most * DIGEST]:
        return most
    low, high = 0, most - 1
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * DIGEST] == b[:middle * DIGEST] else (low, middle - 1)
    return low


class RangeMinimum:
    """Sparse table: minima of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum from each ``first`` to its ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), dtype=self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)])
        return out

    def extents(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row around each ``at`` with which it shares ``depth`` turns; value i belongs to rows i-1 and i."""
        first, last, count = at.copy(), at.copy(), len(self.levels[0])
        for k in range(len(self.levels) - 1, -1, -1):
            step, minima = 1 << k, self.levels[k]
            fits = last + step < count
            fits[fits] = minima[last[fits] + 1] >= depth[fits]
            last[fits] += step
            fits = first - step >= 0
            fits[fits] = minima[first[fits] - step + 1] >= depth[fits]
            first[fits] -= step
        return first, last


def block_nodes(block: int, sequences: list[bytes], ids: np.ndarray, sizes: list[np.ndarray],
                cuts: dict[int, int], spans: dict[int, int]) -> pa.Table:
    """Nodes of one sorted block.

    ``cuts`` holds, by block, the turns its first row shares with the row before it,
    ``spans`` those that all its rows share.
    """
    n, blocks = len(ids), sorted(cuts)
    place = blocks.index(block)
    after = cuts[blocks[place + 1]] if place + 1 < len(blocks) else -1
    common = np.array([cuts[block]] + [shared_turns(a, b) for a, b in zip(sequences, sequences[1:])], dtype=np.int64)
    lengths = np.array([len(s) // DIGEST for s in sequences], dtype=np.int64)

    # One candidate for every prefix of every row; candidate start[i] + d is row i's prefix of d turns.
    start = np.concatenate([[0], np.cumsum(lengths + 1)])
    row = np.repeat(np.arange(n), lengths + 1)
    depth = np.arange(start[-1]) - start[row]
    first, last = RangeMinimum(common).extents(row, depth)
    before = np.concatenate([np.concatenate([[0], np.cumsum(s)]) for s in sizes])     # bytes of a row's first d turns
    total = before[start[1:] - 1]
    smallest = RangeMinimum(ids).of(first, last)
    parent = start[first[np.maximum(np.arange(len(row)) - 1, 0)]] + depth - 1
    own = first == row
    begins = own & (depth > common[row])
    children = np.bincount(parent[begins & (depth > 0)], minlength=len(row))

    def summed(per_row: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(per_row)])
        return sums[hi] - sums[lo]

    new = np.maximum(common + 1, 1)                                     # a row's first turn that no row before it has
    fresh = total - before[start[:-1] + np.minimum(new - 1, lengths)]
    ends_branch = np.append(common[1:], after) < lengths

    node = np.flatnonzero(own)
    i, d, hi = row[node], depth[node], last[node] + 1
    above = np.maximum(d - 1, 0)
    every = summed(total, i, hi) - (hi - i) * before[start[i] + above]
    once = summed(fresh, i + 1, hi) + total[i] - before[start[i] + np.minimum(np.maximum(above, new[i] - 1), lengths[i])]

    # Blocks that prefixes begin in, for those that cross a cut.
    further = [min(cuts[b], spans[b]) for b in blocks[:place][::-1]]
    shared_back = np.minimum.accumulate(np.array([cuts[block], *further]))
    home = np.array(blocks)[place - np.searchsorted(-shared_back, -np.arange(lengths.max() + 1), side="right")]
    crosses = ((first == 0) & (depth <= common[0])) | ((last == n - 1) & (depth <= after))
    named = np.where((first == 0) & (depth <= common[0]), home[depth], block)

    run = np.append(np.flatnonzero(common != lengths), n)               # rows that differ from the row before them
    run = run if run[0] == 0 else np.insert(run, 0, 0)
    texts = {int(a): ",".join(map(str, ids[a:b].tolist())) for a, b in zip(run, run[1:])}
    nothing = hashlib.sha256(b"").hexdigest()
    ends = []
    for r, deep, cut in zip(i.tolist(), (d == lengths[i]).tolist(), crosses[node].tolist()):
        text = texts[r] if deep else None
        ends.append(text if cut else nothing if text is None else hashlib.sha256(text.encode()).hexdigest())
    up = parent[node]
    shared_parent = (d > 0) & crosses[up]
    return pa.table({
        "node_block": pa.array(named[node], pa.int32(), mask=~crosses[node]), "depth": d, "conv_id": smallest[node],
        "parent_block": pa.array(named[up], pa.int32(), mask=~shared_parent),
        "parent_conv_id": pa.array(smallest[up], pa.int64(), mask=(d == 0) | shared_parent),
        "n_convs": hi - i, "n_children": children[node], "n_leaves": summed(ends_branch, i, hi), "saved_bytes": every - once,
        "block": pa.array(np.full(len(node), block), pa.int32()), "ends": pa.array(ends, pa.string())})


def _hash_chunks(batches):
    """SHA-256 of each node's id lists, joined by commas; rows come sorted by node and block."""
    node, digest = None, None
    for batch in batches:
        done = []
        for block, depth, text in zip(*(batch.column(c).to_pylist() for c in ("node_block", "depth", "ends"))):
            if (block, depth) != node:
                done += [(*node, digest.hexdigest())] if node else []
                node, digest = (block, depth), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(text.encode())
        yield _hashed(done)
    yield _hashed([(*node, digest.hexdigest())] if node else [])


def _hashed(rows: list[tuple]) -> pa.RecordBatch:
    blocks, depths, digests = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(depths, pa.int64()), pa.array(digests, pa.string())],
                                      names=["node_block", "depth", "ends"])


def prefix_tree(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node of depth d stands for the conversations that share their first d turns;
    depth 0 holds all. ``conv_id`` is its smallest member, ``parent_conv_id`` that of
    the node one turn shorter. ``n_convs`` counts members, ``n_children`` the ways they
    go on, ``n_leaves`` the openings below it that nobody continues, itself included.
    ``saved_bytes`` is the text that need not be stored again below the node if every
    opening is kept once. ``ends_sha256`` is the hash of the members without a further
    turn: their ids in ascending order, joined by commas.

    Turns are ordered by ``turn``, NULL first, then by content. A NULL role or text
    counts as empty. Rows without a conv_id are left out. Conversations that only
    ``conv_ids`` names have no turns and belong to depth 0. No conversations, no rows.
    A conversation's digests (16 bytes a turn) must fit one task; its texts need not.
    """
    spark = turns.sparkSession
    work = new_work_dir(spark, "prefix-tree")
    rows = materialize(turn_sequences(turns, conv_ids), f"{work}/sequences")
    many = rows.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ordered = (rows.repartitionByRange(1 + many // TURNS_PER_BLOCK, "sequence", "conv_id")
               .withColumn("block", F.spark_partition_id()))
    ordered = materialize(ordered, f"{work}/blocks")

    edge = F.struct("sequence", "conv_id")
    edges = ordered.groupBy("block").agg(F.min(edge).alias("head"), F.max(edge).alias("tail")).orderBy("block")
    cuts, spans, tail = {}, {}, None
    for r in edges.select("block", "head.sequence", F.col("tail.sequence").alias("tail")).toLocalIterator():
        cuts[r.block] = -1 if tail is None else shared_turns(bytes(tail), bytes(r.sequence))
        tail = r.tail
        spans[r.block] = shared_turns(bytes(r.sequence), bytes(tail))

    def nodes(group: pa.Table) -> pa.Table:
        group = group.sort_by([("sequence", "ascending"), ("conv_id", "ascending")])
        return block_nodes(group.column("block")[0].as_py(), group.column("sequence").to_pylist(), group.column("conv_id").to_numpy(),
                           [np.array(s, dtype=np.int64) for s in group.column("sizes").to_pylist()], cuts, spans)

    found = materialize(ordered.groupBy("block").applyInArrow(nodes, NODE), f"{work}/nodes")
    parts = found.where("node_block is not null")
    chunks = parts.where("ends is not null").select("node_block", "depth", "block", "ends")
    hashes = (chunks.repartition("node_block", "depth").sortWithinPartitions("node_block", "depth", "block")
              .mapInArrow(_hash_chunks, "node_block int, depth long, ends string"))
    crossing = (parts.groupBy("node_block", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("parent_block").alias("parent_block"),
                                                         *(F.sum(c).alias(c) for c in ADDED_UP))
                .join(hashes, ["node_block", "depth"], "left")
                .withColumn("ends", F.coalesce("ends", F.sha2(F.lit(b""), 256))).withColumn("parent_conv_id", F.lit(None).cast("long")))
    crossing = materialize(crossing, f"{work}/crossing")
    parents = bounded_broadcast(crossing.select(F.col("node_block").alias("parent_block"), (F.col("depth") + 1).alias("depth"),
                                                F.col("conv_id").alias("crossing_conv_id")))
    columns = ["depth", "conv_id", "parent_block", "parent_conv_id", *ADDED_UP, "ends"]
    return (found.where("node_block is null").select(*columns).union(crossing.select(*columns))
            .join(parents, ["parent_block", "depth"], "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "crossing_conv_id").alias("parent_conv_id"), *ADDED_UP,
                    F.col("ends").alias("ends_sha256")))
