"""Taking data back out of a lakehouse: faulty delivery batches, and people who ask to be erased."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger import storage
from subledger.operators.fx import bounded_broadcast
from subledger.plans import dims
from subledger.plans.lakehouse import BRONZE_A, BRONZE_B, BRONZE_EVENTS, BRONZE_RATES, Lakehouse, REPORT_TABLE
from subledger.schemas import SOURCE_A, SOURCE_B

DIM_CUSTOMER = "dim_customer"
# What is erased of an affected row: customer id and address first.
PERSONAL = ["customer_uuid", "customer_email", "customer_created_at", "region", "city", "postal_code", "session_id", "internal_ref"]
PERSONAL_B = ["cid", "mail", "signup_ts", "state", "zip"]


def changed_events(before: DataFrame, after: DataFrame) -> DataFrame:
    """Events that differ between two builds of one platform's events, ``after`` holding no new ids.

    ``change`` is ``removed`` if the event is gone, ``replaced`` if another delivered
    version of it counts now. NULL is an id like others, and equal to NULL in every column.
    """
    old, new = (df.select("event_id", F.struct(*(c for c in df.columns if c != "event_id")).alias(side))
                for df, side in ((before, "before"), (after, "after")))
    both = old.join(new.withColumnRenamed("event_id", "_id"), F.col("event_id").eqNullSafe(F.col("_id")), "left")
    shown = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("event_timestamp", "event_type", "amount") for side in ("before", "after")]
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        "event_id", F.when(F.col("after").isNull(), F.lit("removed")).otherwise(F.lit("replaced")).alias("change"), *shown)


def plain_address(mail: Column) -> Column:
    """An e-mail address without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(mail, r"(?U)^\s+|\s+\z", ""))


def _person(customer: str, mail: str) -> Column:
    """Whom a row concerns: its customer, or the address where it names no customer."""
    return F.coalesce(F.concat(F.lit("customer "), F.col(customer)), F.concat(F.lit("address "), plain_address(F.col(mail))))


def erase_customers(lake: Lakehouse, requests: DataFrame) -> DataFrame:
    """Erase the people behind the addresses in ``requests`` (column ``email``) from every stored table.

    Affected are rows with a requested address, and rows of a customer whom some stored
    row of the same platform pairs with one. They stay, without what identifies a person,
    so counts and revenue do not change. Replaced versions of the tables are emptied.

    The tables that tell which customers are affected change last: a stopped erasure is
    completed by running it again. Quarantined envelopes that could not be read are
    emptied as well, since nobody can tell whom they concern. Returns the bronze events.

    Two versions of an event with equal id and time are told apart by their other
    columns. If only erased ones differed, a later rebuild may keep the other version.
    """
    spark = lake.spark
    asked = requests.select(plain_address(F.col("email")).alias("_address")).where("_address <> ''").distinct()
    work = f"{lake.root}/erasure"
    asked = bounded_broadcast(storage.materialize(asked, f"{work}/requests"))

    layouts = {SOURCE_A: PERSONAL, SOURCE_B: PERSONAL_B}
    built = {SOURCE_A: BRONZE_A, SOURCE_B: BRONZE_B}
    affected = {}
    for source, personal in layouts.items():
        stored = [(lake.raw(source), personal), (lake.bronze(built[source]), PERSONAL)]
        if storage.committed(spark, lake.landing_path(source)):
            stored.append((lake.landed(source), personal))
        rows = reduce(DataFrame.union, (df.select(_person(*cols[:2]).alias("_affected"), plain_address(F.col(cols[1])).alias("_address"))
                                        for df, cols in stored))
        found = rows.join(asked, "_address", "left_semi").select("_affected").distinct()
        affected[source] = bounded_broadcast(storage.materialize(found, f"{work}/{source}"))

    def erased(df: DataFrame, source: str, personal: list[str]) -> DataFrame:
        """Rows of affected people without their ``personal`` columns; one lookup a row, as a person has one name here."""
        marked = df.withColumn("_who", _person(*personal[:2])).join(affected[source], F.col("_who") == F.col("_affected"), "left")
        return marked.select(*(F.when(F.col("_affected").isNull(), F.col(c)).alias(c) if c in personal else F.col(c) for c in df.columns))

    def erased_aside(df: DataFrame, source: str, personal: list[str]) -> DataFrame:
        """The same for quarantined records, whose addresses count although nobody landed them."""
        marked = (df.withColumn("_mail", plain_address(F.col(personal[1])))
                  .join(asked.withColumnRenamed("_address", "_asked"), F.col("_mail") == F.col("_asked"), "left"))
        cleared = marked.select(*(F.when(F.col("_asked").isNull(), F.col(c)).alias(c) if c in personal else F.col(c) for c in df.columns))
        return erased(cleared, source, personal)

    current = {t: lake.bronze(t) for t in (BRONZE_A, BRONZE_B, BRONZE_RATES)}
    report = lake.stored_report()
    lake.write_bronze({
        BRONZE_A: lambda _: erased(current[BRONZE_A], SOURCE_A, PERSONAL),
        BRONZE_B: lambda _: erased(current[BRONZE_B], SOURCE_B, PERSONAL),
        BRONZE_RATES: lambda _: current[BRONZE_RATES],
        BRONZE_EVENTS: lambda built: built[BRONZE_A].unionByName(built[BRONZE_B]),
        REPORT_TABLE: lambda _: report})
    lake.forget_replaced_bronze()
    if storage.exists(spark, lake.gold_path(DIM_CUSTOMER)):
        dims.dim_customer(lake.bronze(BRONZE_EVENTS)).write.mode("overwrite").parquet(lake.gold_path(DIM_CUSTOMER))
    for source in layouts:
        personal = layouts[source]
        if storage.exists(spark, lake.checked_path(source)):
            aside = lake.quarantined(source)
            if source == SOURCE_A:
                unreadable = F.arrays_overlap("faulty_fields", F.array(F.lit("body"), F.lit("element")))
                aside, personal = aside.withColumn("delivered", F.when(~unreadable, F.col("delivered"))), [*personal, "delivered"]
            lake.replace_quarantine(source, storage.materialize(erased_aside(aside, source, personal), f"{work}/checked_{source}"))
        if storage.committed(spark, lake.landing_path(source)):
            clean = storage.materialize(erased(lake.landed(source), source, layouts[source]), f"{work}/landed_{source}")
            clean.write.mode("overwrite").parquet(lake.landing_path(source))
    lake.write_raw({s: erased(lake.raw(s), s, personal) for s, personal in layouts.items()}, "refresh")
    lake.forget_replaced_raw(tuple(layouts))
    storage.remove(spark, work)             # made above, and holds the requested addresses
    return lake.bronze(BRONZE_EVENTS)
