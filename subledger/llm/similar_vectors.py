"""Near-duplicate embeddings: learnt binary codes, multi-index Hamming tables, exact comparison.

1. Every vector gets a binary code by iterative quantisation (``binary_codes``).
2. Vectors close to a common pivot form a ball so small that any two of its members
   are linked. A group of copies becomes one or a few balls and is never paired up.
3. Balls that share a key in one of the Hamming tables, and whose codes allow a link,
   are candidates.
4. Each member of one ball is compared with the pivot of the other. That settles most
   links by the triangle inequality of angles; only members in between are compared
   one by one, with the original vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.binary_codes import Quantiser, choose_tables, fit_quantiser, unit
from subledger.llm.vectors import as_matrix, common_length, is_sound
from subledger.operators.graph import component_roots
from subledger.session import new_work_dir
from subledger.storage import materialize

FIT_ROWS = 10_000
PIVOT_TABLES = 4
RINGS = 16
MARGIN = 1e-7


def _coded(quantiser: Quantiser, length: int):
    """Function from a column of vectors to the two words of their codes."""
    def code(vectors: pa.Array) -> pa.Array:
        words = quantiser.words(as_matrix(vectors, length))
        return pa.StructArray.from_arrays([pa.array(words[:, 0]), pa.array(words[:, 1])], names=["low", "high"])

    return F.arrow_udf(code, "low long, high long")


def _cosine(length: int):
    """Function from two columns of vectors to their cosines in double precision."""
    def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(np.einsum("ij,ij->i", unit(as_matrix(a, length)), unit(as_matrix(b, length))))

    return F.arrow_udf(cosine, "double")


def _distance(a: str, b: str) -> Column:
    """Fewest bits in which codes of two groups differ: those that are equal within each group but not between them."""
    words = [F.bit_count((F.col(f"{a}.{w}_all").bitwiseXOR(F.col(f"{b}.{w}_all")))
                         .bitwiseAND(F.bitwise_not(F.col(f"{a}.{w}_all").bitwiseXOR(F.col(f"{a}.{w}_any"))))
                         .bitwiseAND(F.bitwise_not(F.col(f"{b}.{w}_all").bitwiseXOR(F.col(f"{b}.{w}_any"))))) for w in ("low", "high")]
    return words[0] + words[1]


def _masks(masks: list[int]) -> Column:
    return F.explode(F.array(*map(F.lit, masks)).cast("array<long>")).alias("mask")


def _balls(codes: DataFrame, rows: DataFrame, masks: list[int], radius: int, widest: float, length: int) -> DataFrame:
    """``node``, ``ball``, ``ring``, ``low``, ``high``: the pivot each vector belongs to and how far out it lies.

    A vector joins the first close vector that its keys lead to, else it is its own pivot.
    """
    keyed = codes.select("node", "low", "high", _masks(masks)).withColumn("key", F.col("low").bitwiseAND(F.col("mask")))
    first = keyed.groupBy("mask", "key").agg(F.min(F.struct(F.xxhash64("node").alias("chance"), "node", "low", "high")).alias("first"))
    differ = F.bit_count(F.col("low").bitwiseXOR(F.col("first.low"))) + F.bit_count(F.col("high").bitwiseXOR(F.col("first.high")))
    near = (keyed.join(first, ["mask", "key"]).where(differ <= radius)
            .groupBy("node").agg(F.min(F.struct("first.chance", "first.node")).alias("first"))
            .select("node", F.col("first.node").alias("pivot")).where("pivot <> node"))
    pivots = rows.select(F.col("node").alias("pivot"), F.col("vector").alias("center"))
    angle = F.acos(F.least(_cosine(length)("vector", "center"), F.lit(1.0)))
    joined = (near.join(rows.select("node", "vector"), "node").join(pivots, "pivot").select("node", "pivot", angle.alias("angle"))
              .where(F.col("angle") <= widest))
    ring = F.least(F.floor(F.col("angle") / widest * RINGS), F.lit(RINGS - 1)).cast("int")
    return codes.join(joined, "node", "left").select(
        "node", F.coalesce("pivot", "node").alias("ball"), F.coalesce(ring, F.lit(0)).alias("ring"), "low", "high")


def _candidates(members: DataFrame, balls: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Pairs of balls (``a`` < ``b``) that share a key and may hold linked members."""
    several = balls.where("size > 1").select("ball")
    one = lambda w: [F.col(w).alias(f"{w}_all"), F.col(w).alias(f"{w}_any")]
    alone = members.join(several, "ball", "left_anti").select("ball", *one("low"), *one("high"), _masks(masks))
    shared = (members.join(several, "ball", "left_semi").select("ball", "low", "high", _masks(masks))
              .groupBy("ball", "mask", F.col("low").bitwiseAND(F.col("mask")))
              .agg(*(f(w).alias(f"{w}_{n}") for w in ("low", "high") for n, f in (("all", F.bit_and), ("any", F.bit_or))))
              .select("ball", "low_all", "low_any", "high_all", "high_any", "mask"))
    keyed = alone.union(shared)
    key = lambda side: F.col(f"{side}.low_all").bitwiseAND(F.col(f"{side}.mask"))
    return (keyed.alias("a").join(keyed.alias("b"), (F.col("a.mask") == F.col("b.mask")) & (key("a") == key("b"))
                                  & (F.col("a.ball") < F.col("b.ball")) & (_distance("a", "b") <= radius))
            .select(F.col("a.ball").alias("a"), F.col("b.ball").alias("b")).distinct())


def _links(pairs: DataFrame, members: DataFrame, balls: DataFrame, rows: DataFrame, cosine: float, length: int, work: str) -> DataFrame:
    """``node``, ``ball``, ``other``, ``links``: how many members of another ball each vector is linked with."""
    widest, cos = math.acos(cosine), _cosine(length)
    vectors = rows.select("node", "vector")
    both = pairs.union(pairs.select("b", "a")).toDF("ball", "other")
    centers = rows.select(F.col("node").alias("other"), F.col("vector").alias("center"))
    near = (both.join(members.select("node", "ball"), "ball").join(vectors, "node").join(centers, "other")
            .select("node", "ball", "other", cos("vector", "center").alias("cosine"))
            .join(balls.select(F.col("ball").alias("other"), "size", "rings", "solid"), "other"))
    ring, room = widest / 2 / RINGS, F.lit(widest - MARGIN) - F.acos(F.greatest(F.least("cosine", F.lit(1.0)), F.lit(-1.0)))
    sure = F.greatest(F.least(F.floor(room / ring), F.lit(RINGS)), F.lit(0)).cast("int")
    near = near.withColumn("sure", F.when(F.col("solid"), F.lit(RINGS)).otherwise(sure))
    counted = F.aggregate(F.slice("rings", F.lit(1), F.col("sure")), F.lit(0).cast("long"), lambda a, x: a + x)
    near = near.withColumn("links", F.when(F.col("solid"), F.when(F.col("cosine") >= cosine, F.col("size")).otherwise(0)).otherwise(counted))
    near = materialize(near.select("node", "ball", "other", "sure", "links", (room > -widest / 2 - MARGIN).alias("reaches"), "size"), f"{work}/near")
    between = (near.where("reaches and links < size and sure < " + str(RINGS))
               .join(members.select(F.col("ball").alias("other"), F.col("node").alias("member"), "ring"), "other").where("ring >= sure")
               .join(vectors, "node").join(rows.select(F.col("node").alias("member"), F.col("vector").alias("center")), "member")
               .where(cos("vector", "center") >= cosine).groupBy("node", "ball", "other").agg(F.count("*").alias("links")))
    return near.select("node", "ball", "other", "links").union(between).where("links > 0")


def link_similar(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``stays`` for every row of ``vectors`` (``vec_id``, ``vector``).

    Rows are linked if the cosine of their vectors, in double precision, is at least
    ``cosine`` (between 0 and 1). ``component_id`` is the smallest vec_id that links lead to; ``stays`` is
    true for one row of each component. Every reported link was checked; of the pairs
    exactly at ``cosine`` about 3 percent are missed, of closer ones fewer.

    A vector that is NULL, empty, zero, or holds a NULL or non-finite entry is linked
    with nothing. Equal rows are linked like others. Rows without a vec_id are too, and
    never name a component that has an id. Vectors of different lengths raise.
    """
    spark = vectors.sparkSession
    work = new_work_dir(spark, "similar-vectors")
    rows = materialize(vectors.select(F.monotonically_increasing_id().alias("node"), "vec_id", F.when(
        is_sound(F.col("vector")) & F.exists("vector", lambda x: x != 0), F.col("vector")).alias("vector")), f"{work}/rows")
    sound = rows.where("vector is not null")
    length, count = common_length(sound, "vector"), sound.count()
    if count < 2:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("stays"))
    sample = sound.select("vector").orderBy(F.xxhash64("vector")).limit(FIT_ROWS).toArrow()
    sample = as_matrix(sample.column("vector"), length)
    quantiser = fit_quantiser(sample)
    masks, radius = choose_tables(quantiser, sample, cosine, count)

    codes = sound.select("node", _coded(quantiser, length)("vector").alias("code")).select("node", "code.*")
    codes = materialize(codes, f"{work}/codes")
    members = materialize(_balls(codes, sound, masks[:PIVOT_TABLES], radius, math.acos(cosine) / 2 - MARGIN, length), f"{work}/members")
    rings = F.array(*(F.count_if(F.col("ring") == i) for i in range(RINGS)))
    balls = materialize(members.groupBy("ball").agg(F.count("*").alias("size"), rings.alias("rings"),
                                                    (F.count_if(F.col("ball") != F.col("node")) == 0).alias("solid")), f"{work}/balls")
    pairs = materialize(_candidates(members, balls, masks, radius), f"{work}/pairs")
    links = materialize(_links(pairs, members, balls, sound, cosine, length, work), f"{work}/links")

    roots = component_roots(links.select(F.col("ball").alias("a"), F.col("other").alias("b")).distinct())
    outside = links.groupBy("node").agg(F.sum("links").alias("outside"))
    placed = (balls.select("ball", "size").join(roots.withColumnsRenamed({"node": "ball", "component": "root"}), "ball", "left")
              .join(members.select("node", "ball"), "ball").join(outside, "node", "left")
              .select("node", F.coalesce("root", "ball").alias("root"), (F.col("size") - 1 + F.coalesce("outside", F.lit(0))).alias("n_links")))
    placed = materialize(rows.select("node", "vec_id").join(placed, "node", "left").withColumn("root", F.coalesce("root", "node")), f"{work}/placed")
    name = F.struct(F.col("vec_id").isNull(), "vec_id", "node")
    leaders = placed.groupBy("root").agg(F.min(name).alias("leader"))
    return placed.join(leaders, "root").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.col("leader.vec_id").alias("component_id"),
        (F.col("leader.node") == F.col("node")).alias("stays"))


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links and component of every embedding, at a cosine of 0.9 or more."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return link_similar(vectors, 0.9).select("vec_id", "n_links", "component_id", F.col("stays").alias("kept"))
