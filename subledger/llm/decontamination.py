"""Benchmark passages in documents, allowing for edits, by q-gram counting and banded alignment.

If a passage of length m occurs with at most k edits, it shares at least
m - q + 1 - k*q of its q-grams with the document, and all of them lie in a band of
k + 1 neighbouring diagonals (position in the document minus position in the
passage). Shared q-grams are therefore counted in overlapping bands; only bands
that reach the bound are aligned. Texts are compared as UTF-8 bytes with A-Z in
lower case and any ASCII white space as a space, so offsets are byte offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.batches import use_small_batches

Q = 12
EDIT_SHARE = 0.05
BLOCK_BYTES = 16 << 20
FILTER_BITS = 22
GAP = b"\0" * 256
MATCHES = "array<struct<item_id:bigint,start_byte:bigint,end_byte:bigint,edits:int>>"

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[9:14] = 32


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each window of Q = 8 + 4 bytes, from hashes of windows of 2, 4 and 8."""
    base = 0x9E3779B97F4A7C15
    power = lambda n: np.uint64(pow(base, n, 1 << 64))
    one = data.astype(np.uint64) + np.uint64(1)
    two = one[:-1] + one[1:] * power(1)
    four = two[:-2] + two[2:] * power(2)
    eight = four[:-4] + four[4:] * power(4)
    full = eight[:len(data) - Q + 1] + four[8:8 + len(data) - Q + 1] * power(8)
    return (full ^ (full >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


class PassageIndex:
    """The q-grams of a block of passages.

    Passages shorter than Q bytes are too short to be told from chance and are
    left out. Each passage may differ in a twentieth of its bytes, or less where
    the bound on shared q-grams would fall below one.
    """

    def __init__(self, passages: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        self.items, hashes, owners, places = [], [], [], []
        for item_id, text in passages:
            data = FOLD[np.frombuffer((text or "").strip().encode("utf-8", "replace"), dtype=np.uint8)]
            if len(data) < Q:
                continue
            edits = min(int(edit_share * len(data)), (len(data) - Q) // Q)
            found = _gram_hashes(data)
            hashes.append(found)
            owners.append(np.full(len(found), len(self.items)))
            places.append(np.arange(len(found)))
            self.items.append((item_id, data.tobytes(), edits))
        join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.empty(0, kind)
        order = np.argsort(join(hashes, np.uint64), kind="stable")
        self._hashes, self._owners, self._places = (join(x, k)[order] for x, k in (
            (hashes, np.uint64), (owners, np.int64), (places, np.int64)))
        self._seen = np.zeros(1 << FILTER_BITS, dtype=bool)
        self._seen[self._hashes >> np.uint64(64 - FILTER_BITS)] = True
        self._width = np.array([2 * (k + 1) for *_, k in self.items], dtype=np.int64)
        self._least = np.array([len(d) - Q + 1 - k * Q for _, d, k in self.items], dtype=np.int64)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """``(item index, start, end, edits, text)`` of the passages in folded texts that start at ``offsets`` with a gap after each.

        A passage is aligned with one text at a time, so no find reaches into a gap.
        """
        if len(data) < Q or not self.items:
            return []
        hashes = _gram_hashes(data)
        at = np.flatnonzero(self._seen[hashes >> np.uint64(64 - FILTER_BITS)])
        first, last = (np.searchsorted(self._hashes, hashes[at], side=s) for s in ("left", "right"))
        times = last - first
        at, first, times = at[times > 0], first[times > 0], times[times > 0]
        rows = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, diagonal = self._owners[rows], np.repeat(at, times) - self._places[rows] + (1 << 20)
        # Bands are two steps of k + 1 diagonals wide and start at every step: each hit counts in two of them.
        step = self._width[item] // 2
        band = diagonal // step
        keys, counts = np.unique(np.concatenate([item << 40 | band, item << 40 | (band - 1)]), return_counts=True)
        keys = keys[counts >= self._least[keys >> 40]]
        ends = np.append(offsets[1:], len(data)) - len(GAP)
        found: dict[tuple[int, int, int], tuple[int, int, int, int, int]] = {}
        for key in keys.tolist():
            i, j = key >> 40, key & ((1 << 40) - 1)
            _, passage, edits = self.items[i]
            low = j * (edits + 1) - (1 << 20)
            first, last = max(0, low - edits), max(0, low + 3 * (edits + 1) + len(passage) + edits)
            for at in range(int(np.searchsorted(ends, first, side="right")), int(np.searchsorted(offsets, last, side="left"))):
                start = max(first, int(offsets[at]))
                region = data[start:min(last, int(ends[at]))].tobytes()
                if (hit := align(passage, region, edits)) is not None:
                    begin, end, cost = start + hit[0], start + hit[1], hit[2]
                    place = i, at, end
                    if place not in found or cost < found[place][3]:
                        found[place] = (i, begin, end, cost, at)
        return _without_overlaps(list(found.values()))


def _without_overlaps(hits: list[tuple[int, int, int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Of overlapping finds of the same passage, the one with the fewest edits."""
    kept: list[tuple[int, int, int, int, int]] = []
    for hit in sorted(hits, key=lambda h: (h[3], h[0], h[1])):
        if not any(k[0] == hit[0] and k[1] < hit[2] and hit[1] < k[2] for k in kept):
            kept.append(hit)
    return sorted(kept, key=lambda h: (h[1], h[0]))


def align(passage: bytes, region: bytes, edits: int) -> tuple[int, int, int] | None:
    """Best place of ``passage`` in ``region``: (start, end, edits), or None beyond the allowed edits.

    The region is as short as the band, so every row of the table covers just it.
    """
    at = region.find(passage)
    if at >= 0:
        return at, at + len(passage), 0
    if not edits:
        return None
    text, width = np.frombuffer(region, dtype=np.uint8), len(region) + 1
    cost, start, column = np.zeros(width, dtype=np.int64), np.arange(width), np.arange(width)
    for n, byte in enumerate(passage, 1):
        # A cell holds cost * 2**32 + start, so that a minimum also carries where the match began.
        above = (cost + 1 << 32) + start
        above[1:] = np.minimum(above[1:], (cost[:-1] + (text != byte) << 32) + start[:-1])
        above = np.minimum.accumulate(above - (column << 32)) + (column << 32)
        cost, start = above >> 32, above & 0xFFFFFFFF
        if cost.min() > edits:
            return None
    end = int(cost.argmin())
    return int(start[end]), end, int(cost[end])


def _matcher(index: PassageIndex):
    """Function from a column of texts to the matches in each."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start_byte", pa.int64()), ("end_byte", pa.int64()), ("edits", pa.int32())]))

    def matches(column: pa.Array) -> pa.Array:
        found: list[list[dict]] = [[] for _ in range(len(column))]
        for first, offsets, data in _joined(column):
            for i, start, end, edits, at in index.find(data, offsets):
                found[first + at].append({"item_id": index.items[i][0], "start_byte": start - int(offsets[at]),
                                          "end_byte": end - int(offsets[at]), "edits": edits})
        return pa.array(found, kind)

    return matches


def find_passages(documents: DataFrame, passages: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """``doc_id``, ``item_id``, ``start_byte``, ``end_byte``, ``edits`` for every passage found in a document.

    ``passages`` has ``item_id`` and ``text``. It is held by every task in blocks
    of about 16 MB; a larger set takes one pass over the documents for each
    block. NULL and empty texts match nothing.
    """
    use_small_batches(documents.sparkSession)
    size = passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, result = int(size // BLOCK_BYTES) + 1, None
    for block in range(blocks):
        chosen = passages.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = PassageIndex([(r.item_id, r.text) for r in chosen.select("item_id", "text").collect()], edit_share)

        part = (documents.select("doc_id", F.arrow_udf(_matcher(index), MATCHES).asNondeterministic()("text").alias("found"))
                .select("doc_id", F.inline("found")))
        result = part if result is None else result.union(part)
    return result


def _joined(column: pa.Array, together: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Folded texts joined with gaps to about a megabyte: first row, start of each text, bytes."""
    first, parts, offsets, size = 0, [], [], 0
    for row in range(len(column)):
        data = (column[row].as_py() or "").encode("utf-8", "replace")
        offsets.append(size)
        parts += [data, GAP]
        size += len(data) + len(GAP)
        if size >= together or row == len(column) - 1:
            yield first, np.array(offsets), FOLD[np.frombuffer(b"".join(parts), dtype=np.uint8)]
            first, parts, offsets, size = row + 1, [], [], 0


def without_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents that hold no passage, in their own columns."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    found = find_passages(documents.select(key.alias("doc_id"), "text"), passages).select(F.col("doc_id").alias("_found")).distinct()
    return documents.join(found, key.eqNullSafe(F.col("_found")), "left_anti")


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and edits."""
    return find_passages(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
