"""Near duplicates: banded MinHash candidates, sequential Bayesian pruning, exact verification.

1. One pass over the texts gives every document a digest of its shingle set, a
   MinHash signature and the keys of its bands. Documents with equal sets are one
   class from then on, however many there are.
2. Classes that share a band key are candidates. They are not paired up: each is
   linked to the smallest class with the key, and connected classes form a family.
3. Inside a family signatures are compared in batches. After each batch a pair is
   dropped if the posterior probability that it is similar enough has fallen below
   the chosen miss probability. Survivors that are not connected yet are verified
   on their full sets.

A family beyond ``FAMILY_BLOCK`` classes or ``BLOCK_BYTES`` of text is split over tasks.
All blocks share a few of its members as pivots, which connect a group of copies in
one linear pass. Classes that stay outside the family's main component are compared
with all if they fit one block. Many such classes are documents on a shared template:
those meet only where they share one of their rarest shingles, which similar sets
always do, so the template itself brings nobody together.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.batches import use_small_batches
from subledger.llm.shingles import Shingler, similarity
from subledger.operators.graph import component_roots
from subledger.session import new_work_dir
from subledger.storage import materialize

MOST_HASHES = 256
BATCH_HASHES = 32
MISS_PROBABILITY = 1e-4
FAMILY_BLOCK = 400
BLOCK_BYTES = 32 << 20
PIVOTS = 40
WEIGHT_BITS = 18


def band_shape(percent: int) -> tuple[int, int]:
    """Bands and rows: the most selective that misses a pair at the threshold once in 10,000 or less."""
    share = percent / 100
    fits = [(MOST_HASHES // rows, rows) for rows in range(1, 33)
            if (1 - share ** rows) ** (MOST_HASHES // rows) <= MISS_PROBABILITY]
    return fits[-1] if fits else (MOST_HASHES, 1)


@lru_cache(maxsize=8)
def fewest_matches(percent: int, hashes: int) -> tuple[int, ...]:
    """For each batch, the fewest equal hashes with which a pair stays.

    With a uniform prior, the posterior probability that a pair with m of n equal
    hashes reaches the threshold p is that of at most m successes in n + 1 trials
    at p. One byte is kept of each hash, so unequal ones agree once in 256.
    """
    p = percent / 100 + (1 - percent / 100) / 256
    bounds = []
    for n in range(BATCH_HASHES, hashes + 1, BATCH_HASHES):
        tail, m = 0.0, -1
        while tail < MISS_PROBABILITY:
            m += 1
            tail += comb(n + 1, m) * p ** m * (1 - p) ** (n + 1 - m)
        bounds.append(m)
    return tuple(bounds)


def signature(hashes: np.ndarray, count: int) -> np.ndarray:
    """``count`` MinHash values of a set of 64-bit hashes."""
    rng = np.random.default_rng(20)
    factors = rng.integers(0, 1 << 32, count, dtype=np.uint32)[:, None] | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, count, dtype=np.uint32)[:, None]
    short, least = (hashes >> np.uint64(32)).astype(np.uint32), np.full(count, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (short[at:at + 2048] * factors + shifts).min(axis=1), out=least)
    return least


def _describe(words: int, percent: int):
    """Function from a column of texts to set size, digest, signature bytes and band keys."""
    bands, rows = band_shape(percent)

    def describe(texts: pa.Array) -> pa.Array:
        sizes, digests, short, keys = [], [], [], []
        for found in Shingler(words).sets(texts.to_pylist()):
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            values = signature(found, bands * rows) if len(found) else np.zeros(0, dtype=np.uint32)
            short.append((values & 0xFF).astype(np.uint8).tobytes())
            keys.append([xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - (1 << 63)
                         for i, band in enumerate(values.reshape(-1, rows))])
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(short, pa.binary()),
                                           pa.array(keys, pa.list_(pa.int64()))], names=["n_shingles", "digest", "signature", "bands"])

    return F.arrow_udf(describe, "n_shingles long, digest binary, signature binary, bands array<long>")


def linked(signatures: np.ndarray, sets: list[np.ndarray], percent: int) -> list[int]:
    """For each member the smallest member it is connected with by verified links."""
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    sizes, bounds = np.array([len(s) for s in sets]), fewest_matches(percent, signatures.shape[1])
    for i in range(len(sets) - 1):
        own = np.arange(i + 1, len(sets))
        own = own[100 * np.minimum(sizes[own], sizes[i]) >= percent * np.maximum(sizes[own], sizes[i])]
        matches = np.zeros(len(own), dtype=np.int64)
        for batch, least in enumerate(bounds):
            at = slice(batch * BATCH_HASHES, (batch + 1) * BATCH_HASHES)
            matches += (signatures[own, at] == signatures[i, at]).sum(axis=1)
            own, matches = own[matches >= least], matches[matches >= least]
            if not len(own):
                break
        for j in own[np.argsort(-matches, kind="stable")].tolist():
            a, b = find(i), find(j)
            if a != b:
                shared, union = similarity(sets[i], sets[j])
                if 100 * shared >= percent * union:
                    root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(sets))]


def _links_within(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between classes of each ``unit``: every class to the first one of its component."""
    def link(unit: pa.Table) -> pa.Table:
        unit = unit.sort_by("digest")
        digests = unit.column("digest").to_pylist()
        signatures = np.stack([np.frombuffer(s, dtype=np.uint8) for s in unit.column("signature").to_pylist()])
        roots = linked(signatures, Shingler(words).sets(unit.column("text").to_pylist()), percent)
        pairs = [(digests[i], digests[r]) for i, r in enumerate(roots) if digests[i] != digests[r]]
        return pa.table([pa.array([a for a, _ in pairs], pa.binary()), pa.array([b for _, b in pairs], pa.binary())], names=["a", "b"])

    return members.select("unit", "digest", "signature", "text").groupBy("unit").applyInArrow(link, "a binary, b binary")


def _n_blocks() -> Column:
    """Blocks that a group of members needs."""
    return F.ceil(F.greatest(F.count("*") / FAMILY_BLOCK, F.sum(F.octet_length("text")) / BLOCK_BYTES))


def _upto(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _sized(members: DataFrame) -> DataFrame:
    """Members of each ``family`` of two or more, with its ``count`` and ``blocks``."""
    return members.join(members.groupBy("family").agg(F.count("*").alias("count"), _n_blocks().alias("blocks")).where("count > 1"), "family")


def _block_links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links inside the blocks of each family; all blocks of one share its pivots."""
    pivot = F.pmod(F.xxhash64("digest", F.lit(1)), F.col("count")) < F.least(F.lit(PIVOTS), F.col("count") / 10)
    own = F.pmod(F.xxhash64("digest"), F.col("blocks"))
    blocks = F.when((F.col("blocks") > 1) & pivot, _upto(F.col("blocks"))).otherwise(F.array(own))
    return _links_within(members.withColumn("block", F.explode(blocks)).withColumn("unit", F.struct("family", "block")), words, percent)


def _with_roots(members: DataFrame, links: DataFrame) -> DataFrame:
    roots = component_roots(links).withColumnsRenamed({"node": "digest", "component": "root"})
    return members.join(roots, "digest", "left").withColumn("root", F.coalesce("root", "digest"))


def _shingle_weights(members: DataFrame, words: int) -> np.ndarray:
    """How often shingles occur in ``members``, summed over the shingles that share their first ``WEIGHT_BITS`` bits."""
    def count(batches):
        shingler, weights = Shingler(words), np.zeros(1 << WEIGHT_BITS, dtype=np.int64)
        for batch in batches:
            for found in shingler.sets(batch.column("text").to_pylist()):
                weights += np.bincount(found >> np.uint64(64 - WEIGHT_BITS), minlength=len(weights))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["slot", "weight"])

    total = members.select("text").mapInArrow(count, "slot long, weight long").groupBy("slot").agg(F.sum("weight").alias("weight")).toArrow()
    weights = np.zeros(1 << WEIGHT_BITS, dtype=np.int64)
    weights[total.column("slot").to_numpy()] = total.column("weight").to_numpy()
    return weights


def rarest(found: np.ndarray, weights: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set: so many that any set similar to it has one of them among its own rarest.

    Two sets at the threshold share at least that percentage of each. Whatever the
    order of all shingles, the first one shared is thus among the remaining ones and
    one more. The weights only decide how few sets meet, never whether similar ones do.
    """
    order = np.lexsort((found, weights[found >> np.uint64(64 - WEIGHT_BITS)]))
    return found[order[:len(found) - (percent * len(found) + 99) // 100 + 1]]


def _rare_shingle_links(members: DataFrame, links: DataFrame, words: int, percent: int, work: str) -> DataFrame:
    """Links between ``members`` that share one of their rarest shingles and are not yet connected by ``links``."""
    weights = _shingle_weights(members, words)

    def choose(texts: pa.Array) -> pa.Array:
        return pa.array([rarest(found, weights, percent).view(np.int64) for found in Shingler(words).sets(texts.to_pylist())],
                        pa.list_(pa.int64()))

    def meetings(placed: DataFrame) -> DataFrame:
        """Shingles at which classes of different components meet."""
        met = rare.join(placed.select("digest", "root"), "digest")
        apart = met.groupBy("shingle").agg(F.count("*").alias("classes"), F.min("root").alias("least"), F.max("root").alias("most"))
        return met.join(apart.where("least <> most").select("shingle", "classes"), "shingle").select("digest", "shingle", "classes")

    rare = materialize(members.select("digest", F.explode(F.arrow_udf(choose, "array<long>")("text")).alias("shingle")), f"{work}/rare")
    # A group of copies meets at many shingles. Its most common one connects it, which settles most of the others.
    favourite = meetings(members).groupBy("digest").agg(F.max(F.struct("classes", "shingle")).alias("most"))
    gathered = _sized(members.drop("family", "count", "blocks").join(favourite.select("digest", F.col("most.shingle").alias("family")), "digest"))
    links = materialize(links.union(_block_links(gathered, words, percent)), f"{work}/gathered-links")
    members = _with_roots(members.select("digest", "family", "signature", "text"), links)
    left = materialize(meetings(members).join(members.select("digest", "family"), "digest"), f"{work}/meetings")
    # Where few classes meet at many shingles, comparing them all at once sends fewer rows.
    plans = left.groupBy("family").agg(F.count("*").alias("rows"), F.countDistinct("digest").alias("distinct"))
    apart = plans.select("family", (F.col("distinct") * F.ceil(F.col("distinct") / FAMILY_BLOCK) > F.col("rows")).alias("apart"))
    group = F.struct("family", F.when(F.col("apart"), F.col("shingle")).alias("shingle"))
    left = left.join(apart, "family").select("digest", group.alias("group")).distinct().join(members.drop("family"), "digest")
    own = F.pmod(F.xxhash64("digest"), F.col("blocks"))
    cells = F.transform(_upto(F.col("blocks")), lambda other: F.struct(F.least(own, other).alias("row"), F.greatest(own, other).alias("column")))
    cells = left.join(left.groupBy("group").agg(_n_blocks().alias("blocks")), "group").withColumn("cell", F.explode(cells))
    return links.union(_links_within(cells.withColumn("unit", F.struct("group", "cell")), words, percent))


def _family_links(members: DataFrame, words: int, percent: int, work: str) -> DataFrame:
    """Verified links between the classes of each ``family`` that connect all its similar classes."""
    members = materialize(_sized(members), f"{work}/members")
    links = materialize(_block_links(members, words, percent), f"{work}/links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    placed = _with_roots(large, links)
    main = placed.groupBy("family", "root").count().groupBy("family").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    placed = materialize(placed.join(main, "family").withColumn("outside", F.col("root") != F.col("main")), f"{work}/large")
    placed = placed.join(placed.where("outside").groupBy("family").agg(_n_blocks().alias("rest_blocks")), "family")
    columns = F.when(F.col("outside"), _upto(F.col("blocks"))).otherwise(F.array(F.pmod(F.xxhash64("digest"), F.col("blocks"))))
    few = placed.where("rest_blocks = 1").withColumn("column", F.explode(columns)).withColumn("unit", F.struct("family", "column"))
    links = materialize(links.union(_links_within(few, words, percent)), f"{work}/large-links")
    many = placed.where("rest_blocks > 1")
    return links if many.isEmpty() else _rare_shingle_links(many, links, words, percent, work)


def group_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``component_id``, ``stays`` for every row of ``documents``.

    Two documents are linked if their sets of ``words``-word shingles share at
    least ``percent`` of their union. ``component_id`` is the smallest doc_id that
    links lead to. ``stays`` is true for one (doc_id, text) of each component.
    Documents without words are linked with nothing and stay. Rows without an id
    are linked like others but never name a component that has an id.
    """
    use_small_batches(documents.sparkSession)
    work = new_work_dir(documents.sparkSession, "near-duplicates")
    rows = materialize(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), _describe(words, percent)("text").alias("set"))
                       .select("doc_id", "text_hash", "set.*"), f"{work}/sets")
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    classes = materialize(rows.where("digest is not null").groupBy("digest").agg(
        F.min(name).alias("first"), F.any_value("signature").alias("signature"), F.any_value("bands").alias("bands")), f"{work}/classes")
    # 64-bit names are enough here: an accidental meeting only enlarges a family.
    keys = classes.select(F.xxhash64("digest").alias("node"), F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("other")).where("hub <> other").select("key", "hub")
    families = component_roots(keys.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    families = families.union(families.select("component", "component").distinct()).toDF("node", "family")
    found = (classes.withColumn("node", F.xxhash64("digest")).join(families, "node").select("digest", "signature", "first", "family")
             .withColumns({"doc_id": F.col("first.doc_id"), "text_hash": F.col("first.text_hash")}))
    same = documents.select(F.col("doc_id").alias("id"), "text").withColumn("hash", F.xxhash64("text"))
    members = (found.join(same, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
               .groupBy("digest").agg(*(F.any_value(c).alias(c) for c in ("signature", "family", "text"))))
    roots = component_roots(_family_links(members, words, percent, work)).withColumnsRenamed({"node": "digest", "component": "root"})
    placed = classes.select("digest", "first").join(roots, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    leaders = placed.groupBy("root").agg(F.min("first").alias("leader"))
    leader_of = placed.join(leaders, "root").select("digest", "leader")
    return (rows.select("doc_id", "text_hash", "n_shingles", "digest").join(leader_of, "digest", "left")
            .select("doc_id", "text_hash", "n_shingles",
                    F.when(F.col("leader").isNull(), F.col("doc_id")).otherwise(F.col("leader.doc_id")).alias("component_id"),
                    (F.col("leader").isNull() | name.eqNullSafe(F.col("leader"))).alias("stays")))


def without_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, in its own columns."""
    kept = (group_near_duplicates(documents, words, percent).where("stays")
            .select(F.struct("doc_id", "text_hash").alias("_kept")).distinct())
    keyed = documents.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    return (keyed.join(kept, F.col("_key").eqNullSafe(F.col("_kept")), "left_semi").dropDuplicates(["_key"]).drop("_key"))


def duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at least 85 percent shared."""
    return (group_near_duplicates(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), 3, 85)
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
