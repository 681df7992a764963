"""Token-id files in word-aligned Simple-8b coding.

A file is a row of blocks and each block stands alone:

* five unsigned 64-bit numbers: documents, ids, distinct ids, words, escapes;
* document ids (signed 64-bit, smallest value for NULL) and their lengths (unsigned 32-bit);
* the distinct ids, most frequent first (unsigned 32-bit): ids are stored as ranks in this table;
* the position of every 1024th word's first id (unsigned 64-bit), so that a reader can start inside a block;
* the words: a selector in the top four bits says how many ranks of how many bits follow;
* escapes (position and rank, unsigned 64-bit): ranks too rare and wide for their surroundings, stored as 0.

Numbers are little-endian. Both directions work on whole blocks with array operations.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.batches import use_small_batches
from subledger.llm.streams import open_reader, open_writer
from subledger.llm.tokenizing import tokenizer
from subledger.session import new_work_dir
from subledger.storage import materialize

# Ranks in a word and bits for each, by selector.
SELECTORS = ((60, 1), (20, 3), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (2, 30), (1, 60))
ESCAPE_FROM_BITS = 15
BLOCK_IDS = 1 << 20
OFFSET_EVERY = 1024
NO_ID = np.iinfo(np.int64).min
END_OF_TEXT = 2


def pack(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words of ``ranks`` (below 2**60) and the position at which each word starts."""
    n = len(ranks)
    plain = ranks.astype(np.int32) if n and ranks.max() < 1 << 31 else ranks
    choice = np.full(n, len(SELECTORS) - 1, dtype=np.uint8)
    for selector in range(len(SELECTORS) - 2, -1, -1):
        # A word can take `count` ranks from here if the next one that is too wide comes later.
        count, width = SELECTORS[selector]
        wide = np.flatnonzero(plain >= 1 << width) if width < 31 or plain is ranks else np.empty(0, dtype=np.int64)
        borders = np.concatenate([[-1], wide, [n]])
        length = np.diff(borders)
        # Stretches without a wide rank; the ranks in them with enough room before the border get this selector.
        long = length > count
        first, places = borders[:-1][long] + 1, length[long] - count
        where = np.repeat(first - np.cumsum(places) + places, places) + np.arange(places.sum())
        choice[where] = selector
    jumps, starts, at = np.array([c for c, _ in SELECTORS])[choice].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += jumps[at]
    starts = np.array(starts, dtype=np.int64)
    chosen, words = choice[starts], np.zeros(len(starts), dtype=np.uint64)
    for selector, (count, width) in enumerate(SELECTORS):
        own = chosen == selector
        if own.any():
            values = ranks[starts[own][:, None] + np.arange(count)].astype(np.uint64) << (np.arange(count, dtype=np.uint64) * np.uint64(width))
            words[own] = np.bitwise_or.reduce(values, axis=1) | np.uint64(selector << 60)
    return words, starts


def unpack(words: np.ndarray) -> np.ndarray:
    """The ranks of Simple-8b words, in order."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([c for c, _ in SELECTORS])[chosen]
    starts = np.cumsum(counts) - counts
    ranks = np.empty(int(counts.sum()), dtype=np.uint64)
    for selector, (count, width) in enumerate(SELECTORS):
        own = chosen == selector
        if own.any():
            shifts = np.arange(count, dtype=np.uint64) * np.uint64(width)
            ranks[starts[own][:, None] + np.arange(count)] = (words[own][:, None] >> shifts) & np.uint64((1 << width) - 1)
    return ranks


def encode_block(doc_ids: list[int | None], texts: list[bytes]) -> bytes:
    """One block from documents and their ids as little-endian unsigned 32-bit integers."""
    ids = np.frombuffer(b"".join(texts), dtype="<u4")
    counts = np.bincount(ids) if len(ids) else np.zeros(1, dtype=np.int64)
    table = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype("<u4")
    rank_of = np.zeros(len(counts), dtype=np.uint64)
    rank_of[table] = np.arange(len(table), dtype=np.uint64)
    ranks = rank_of[ids]
    wide = np.flatnonzero(ranks >> np.uint64(ESCAPE_FROM_BITS))
    escapes = np.stack([wide.astype(np.uint64), ranks[wide]], axis=1)
    ranks[wide] = 0
    words, starts = pack(ranks)
    head = np.array([len(doc_ids), len(ids), len(table), len(words), len(wide)], dtype="<u8")
    names = np.array([NO_ID if d is None else d for d in doc_ids], dtype="<i8")
    lengths = np.array([len(t) // 4 for t in texts], dtype="<u4")
    return b"".join(a.tobytes() for a in (head, names, lengths, table, starts[::OFFSET_EVERY].astype("<u8"),
                                          words.astype("<u8"), escapes.astype("<u8")))


def decode_blocks(source: pa.NativeFile) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, lengths and token ids of each block of a file."""
    def read(kind: str, count: int) -> np.ndarray:
        return np.frombuffer(source.read(int(count) * np.dtype(kind).itemsize), dtype=kind)

    while len(head := read("<u8", 5)):
        docs, n_ids, distinct, n_words, n_escapes = head
        names, lengths, table = read("<i8", docs), read("<u4", docs), read("<u4", distinct)
        read("<u8", -(-int(n_words) // OFFSET_EVERY))
        ranks = unpack(read("<u8", n_words))
        escapes = read("<u8", 2 * n_escapes).reshape(-1, 2)
        ranks[escapes[:, 0].astype(np.int64)] = escapes[:, 1]
        yield names, lengths, table[ranks] if n_ids else np.empty(0, dtype="<u4")


def write_token_files(documents: DataFrame, vocabulary: str, folder: str, end: int = END_OF_TEXT) -> DataFrame:
    """Tokenize ``doc_id``, ``text`` into files that follow the order of doc_id; return ``part``, ``path``, ``ids``.

    The texts are range-partitioned before they are tokenized, so each is encoded
    once, and every partition becomes one file. NULL ids come first, equal ids are
    ordered by text. Only the files of finished tasks are returned.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        path, total, out = f"{folder}/{uuid.uuid4().hex}.ids", 0, None
        names, texts, held = [], [], 0
        closing = np.array([end], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                piece = batch.slice(at, 256)
                encoded = [ids + closing for ids in tokenizer(vocabulary).encode(piece.column("text").to_pylist())]
                names += piece.column("doc_id").to_pylist()
                texts += encoded
                held += sum(map(len, encoded)) // 4
                if held >= BLOCK_IDS:
                    out = out or open_writer(path)
                    out.write(encode_block(names, texts))
                    total, names, texts, held = total + held, [], [], 0
        if names:
            out = out or open_writer(path)
            out.write(encode_block(names, texts))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [path], "ids": [total + held]})

    use_small_batches(documents.sparkSession)
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(ordered.mapInArrow(write, "part long, path string, ids long"), f"{folder}/_files")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` of every document in token files, in parallel by file.

    ``start`` counts the ids of all documents before it. The number of ids in each
    file, one row a file, gives every file its own start.
    """
    spark = files.sparkSession
    listed, before = [], 0
    for row in sorted(files.collect(), key=lambda r: r.part):
        listed.append((row.path, before))
        before += row.ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                start = file["start"]
                with open_reader(file["path"]) as source:
                    for names, lengths, ids in decode_blocks(source):
                        ends = np.cumsum(lengths, dtype=np.int64)
                        data = memoryview(ids.astype("<u4").tobytes())
                        yield pa.RecordBatch.from_arrays([
                            pa.array(names, mask=names == NO_ID), pa.array(start + ends - lengths), pa.array(lengths, pa.int64()),
                            pa.array([zlib.crc32(data[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())], pa.int64())],
                            names=["doc_id", "start", "n_tokens", "ids_crc32"])
                        start += len(ids)

    return (spark.createDataFrame(listed, "path string, start long").repartition(max(1, len(listed)))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_tokens(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Encode all documents into token files and describe each from what the files hold.

    ``vocabulary`` is a tokenizer file; by default ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR.
    """
    import os

    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return read_token_files(write_token_files(documents, vocabulary, new_work_dir(spark, "tokens")))
