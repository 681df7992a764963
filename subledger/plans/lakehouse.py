"""Stored layers of one deployment and the batch pipeline that fills them.

Folder layout below ``root`` (any path every executor can reach)::

    landing/<source>                 typed Parquet, replaced by each landing
    checked/<source>/sound=<t|f>     delivered records split by ``land_sound``; sound=false is the quarantine
    raw/raw_<source>/<a|b>/load=<id> typed history, appended or refreshed
    raw/_loads                       log: which loads the raw tables consist of
    raw/_withdrawn                   log: delivery batches left out of bronze
    traced/<source>-<id>             landed rows that name their envelope, for audits
    bronze/<table>/slot=<a|b>        two build slots per bronze table
    bronze/_builds                   append-only log: which slot is current
    gold/...                         exports

Bronze is rebuilt into the slot that is *not* current and the log names the
new slot only after all four bronze tables are complete, so a stopped rebuild
never becomes visible and readers always see one consistent build. The raw tables
change in the same way: a refresh fills the idle slot, an append adds a folder, and
one log entry then makes the new loads of all sources visible at once. Landing
validates and writes all three sources before any raw table is touched.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from subledger import storage
from subledger.plans import bronze as B
from subledger.plans import quarantine
from subledger.plans.report import dropped_record_audit, monthly_report, report_preview, warn_on_dropped
from subledger.schemas import (
    LANDED_FEED_A, LANDED_FEED_B, LANDED_RATES, SOURCE_A, SOURCE_B, SOURCE_RATES,
    REPORT_COLUMNS,
)
from subledger.session import configure_session
from subledger.sources import feed_a, feed_b, rates

log = logging.getLogger(__name__)

LANDED_SCHEMAS = {SOURCE_A: LANDED_FEED_A, SOURCE_B: LANDED_FEED_B, SOURCE_RATES: LANDED_RATES}
SOURCES = (SOURCE_A, SOURCE_B, SOURCE_RATES)
BRONZE_A = "bronze_apfel_subscriptions"
BRONZE_B = "bronze_fenster_subscriptions"
BRONZE_RATES = "bronze_exchange_rates"
BRONZE_EVENTS = "bronze_subscriptions"
BRONZE_TABLES = (BRONZE_A, BRONZE_B, BRONZE_RATES, BRONZE_EVENTS)
REPORT_VIEW = "gold_cfo_report"
REPORT_TABLE = "_report"      # the report of each build, stored beside its bronze tables
SLOTS = ("a", "b")


class Lakehouse:
    """Landing, raw, bronze and gold tables of one deployment below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")
        self._slot: str | None = None
        self.loads = storage.CommitLog(spark, f"{self.root}/raw/_loads")
        self.withdrawn = storage.CommitLog(spark, f"{self.root}/raw/_withdrawn")

    # ---- paths -------------------------------------------------------------
    def landing_path(self, source: str) -> str:
        return f"{self.root}/landing/{source}"

    def raw_path(self, source: str) -> str:
        return f"{self.root}/raw/raw_{source}"

    def bronze_path(self, table: str) -> str:
        return f"{self.root}/bronze/{table}"

    @property
    def builds_path(self) -> str:
        return f"{self.root}/bronze/_builds"

    # ---- landing -----------------------------------------------------------
    def _write_landing(self, df: DataFrame, source: str) -> None:
        df.write.mode("overwrite").parquet(self.landing_path(source))

    def land_feed_a(self, payloads: DataFrame) -> int:
        """Flatten, type and land platform A; fail on bad values or a key absent everywhere."""
        return self._write_feed_a(payloads, self.landing_path(SOURCE_A))

    def trace_feed_a(self, payloads: DataFrame) -> DataFrame:
        """Platform A as landed, with ``payload_id`` and ``received_at`` of each row's envelope, stored apart from the landing."""
        path = f"{self.root}/traced/{SOURCE_A}-{uuid.uuid4().hex[:12]}"
        self._write_feed_a(payloads, path, "payload_id", "received_at")
        return self.spark.read.parquet(path)

    def _write_feed_a(self, payloads: DataFrame, path: str, *also: str) -> int:
        elements = feed_a.envelope_elements(payloads)
        obs = Observation("feed_a_keys")
        observed = elements.observe(obs, *feed_a.key_presence())
        observed.select(*also, *feed_a.typed_event_columns()).write.mode("overwrite").parquet(path)
        metrics = obs.get
        missing = feed_a.never_delivered(payloads, feed_a.absent_keys(metrics))
        if missing:
            storage.remove(self.spark, path)        # written by this call
            raise ValueError(f"platform A feed lacks declared keys in every element: {missing}")
        log.info("landed %s: %d rows extracted and written", SOURCE_A, metrics["_rows"])
        return int(metrics["_rows"])

    def _land_counted(self, typed: DataFrame, source: str) -> int:
        obs = Observation(f"{source}_rows")
        self._write_landing(typed.observe(obs, F.count(F.lit(1)).alias("rows")), source)
        rows = int(obs.get["rows"])
        log.info("landed %s: %d rows extracted and written", source, rows)
        return rows

    def land_feed_b(self, records: DataFrame) -> int:
        return self._land_counted(feed_b.land_feed_b(records), SOURCE_B)

    def land_rates(self, rate_rows: DataFrame) -> int:
        return self._land_counted(rates.land_rates(rate_rows), SOURCE_RATES)

    def land_all(self, payloads: DataFrame, records: DataFrame, rate_rows: DataFrame) -> DataFrame:
        """Land the three sources; any failure stops the run before raw is touched."""
        counts = [
            (SOURCE_A, self.land_feed_a(payloads)),
            (SOURCE_B, self.land_feed_b(records)),
            (SOURCE_RATES, self.land_rates(rate_rows)),
        ]
        return self.spark.createDataFrame(counts, "source string, rows bigint")

    def land_sound(self, payloads: DataFrame, records: DataFrame, rate_rows: DataFrame) -> DataFrame:
        """Land every record that strict landing accepts and set the others aside for repair.

        Each delivery is read once and stored split by soundness. The quarantine keeps
        what was delivered and the fields at fault (see ``quarantined``). Broken records
        never stop the run; a declared key that is absent from all of platform A still does.
        Returns ``source``, ``landed``, ``set_aside``.
        """
        obs = Observation("checked_feed_a")
        checked = {SOURCE_A: quarantine.checked_feed_a(payloads).observe(obs, *feed_a.key_presence()),
                   SOURCE_B: quarantine.checked_feed_b(records), SOURCE_RATES: quarantine.checked_rates(rate_rows)}
        parts, counts = {}, []
        for source, df in checked.items():
            df.write.mode("overwrite").partitionBy("sound").parquet(self.checked_path(source))
            parts[source] = self.spark.read.schema(df.schema).parquet(self.checked_path(source))
        missing = feed_a.never_delivered(payloads, feed_a.absent_keys(obs.get))
        if missing:
            raise ValueError(f"platform A feed lacks declared keys in every element: {missing}")
        types = {SOURCE_A: lambda df: df.select(*feed_a.typed_event_columns()), SOURCE_B: feed_b.land_feed_b, SOURCE_RATES: rates.land_rates}
        for source, df in parts.items():
            landed = self._land_counted(types[source](df.where("sound")), source)
            aside = df.where("not sound").count()
            storage.empty_folder(df.drop("sound"), f"{self.checked_path(source)}/sound=true")
            (log.warning if aside else log.info)("%s: %d records set aside", source, aside)
            counts.append((source, landed, aside))
        return self.spark.createDataFrame(counts, "source string, landed bigint, set_aside bigint")

    def checked_path(self, source: str) -> str:
        return f"{self.root}/checked/{source}"

    def quarantined(self, source: str) -> DataFrame:
        """Records that the last ``land_sound`` set aside, as delivered, with their ``faulty_fields``."""
        aside = f"{self.checked_path(source)}/sound=false"
        if storage.exists(self.spark, aside):
            return self.spark.read.parquet(aside)
        return self.spark.read.parquet(f"{self.checked_path(source)}/sound=true")       # emptied once landed

    def replace_quarantine(self, source: str, records: DataFrame) -> None:
        records.write.mode("overwrite").parquet(f"{self.checked_path(source)}/sound=false")

    def landed(self, source: str) -> DataFrame:
        """The landed table of ``source``; fails unless a landing write completed."""
        path = self.landing_path(source)
        if not storage.committed(self.spark, path):
            raise FileNotFoundError(f"no complete landing at {path}")
        return self.spark.read.schema(LANDED_SCHEMAS[source]).parquet(path)

    # ---- raw ---------------------------------------------------------------
    def load_raw(self, mode: str = "refresh", sources: tuple[str, ...] = SOURCES) -> DataFrame:
        """Append (``append``) or replace (``refresh``) each raw table with its landing.

        Every landing is resolved first, so a missing landing fails before any
        raw table changes.
        """
        if mode not in ("append", "refresh"):
            raise ValueError(f"unknown load mode {mode!r}")
        self.write_raw({s: self.landed(s) for s in sources}, mode)
        return self.raw_sizes(sources)

    def write_raw(self, frames: dict[str, DataFrame], mode: str) -> None:
        """Append to or replace several raw tables; readers see all of the change or nothing."""
        current, load = self.loads.current(), uuid.uuid4().hex[:12]
        changed = dict(current)
        for source, df in frames.items():
            slot = self._raw_slot(current, source)
            if mode == "refresh":
                slot = SLOTS[1] if slot == SLOTS[0] else SLOTS[0]
            (df.withColumn("load", F.lit(load)).write.mode("overwrite" if mode == "refresh" else "append")
             .option("partitionOverwriteMode", "static").partitionBy("load").parquet(f"{self.raw_path(source)}/{slot}"))
            folder = f"{slot}/load={load}"
            added = [folder] if storage.exists(self.spark, f"{self.raw_path(source)}/{folder}") else []     # no rows, no folder
            changed[source] = added if mode == "refresh" else current.get(source, []) + added
        self.loads.commit(changed)

    @staticmethod
    def _raw_slot(current: dict[str, list[str]], source: str) -> str:
        return current[source][0].partition("/")[0] if current.get(source) else SLOTS[0]

    def raw(self, source: str) -> DataFrame:
        """All loaded rows of ``source``; fails if it was never loaded."""
        folders = self.loads.current().get(source)
        if folders is None:
            raise FileNotFoundError(f"{source} was never loaded below {self.root}")
        if not folders:
            return self.spark.createDataFrame([], LANDED_SCHEMAS[source])
        return self.spark.read.schema(LANDED_SCHEMAS[source]).parquet(*(f"{self.raw_path(source)}/{f}" for f in folders))

    def forget_replaced_raw(self, sources: tuple[str, ...] = SOURCES) -> None:
        """Empty the slots that the last refresh replaced, for instance after an erasure."""
        current = self.loads.current()
        for source in sources:
            idle = SLOTS[1] if self._raw_slot(current, source) == SLOTS[0] else SLOTS[0]
            storage.empty_folder(self.spark.createDataFrame([], LANDED_SCHEMAS[source]), f"{self.raw_path(source)}/{idle}")

    # ---- withdrawn delivery batches ------------------------------------------
    def withdraw_batches(self, first: str, last: str) -> None:
        """Leave platform B batches from ``first`` to ``last`` out of bronze from its next rebuild on; raw keeps them."""
        ranges = self.withdrawn.current()
        self.withdrawn.commit({"first": [*ranges.get("first", []), first], "last": [*ranges.get("last", []), last]})

    def restore_batches(self, first: str, last: str) -> None:
        """Undo ``withdraw_batches`` of just these bounds."""
        ranges = self.withdrawn.current()
        kept = [r for r in zip(ranges.get("first", []), ranges.get("last", [])) if r != (first, last)]
        self.withdrawn.commit({"first": [a for a, _ in kept], "last": [b for _, b in kept]})

    def counted_raw(self, source: str) -> DataFrame:
        """Raw rows that bronze is built from: all but those of withdrawn batches."""
        rows = self.raw(source)
        if source == SOURCE_B:
            ranges = self.withdrawn.current()
            for first, last in zip(ranges.get("first", []), ranges.get("last", [])):
                rows = rows.where(F.col("batch_id").isNull() | ~F.col("batch_id").between(first, last))
        return rows

    def raw_sizes(self, sources: tuple[str, ...] = SOURCES) -> DataFrame:
        sizes = [(f"raw_{s}", self.raw(s).count()) for s in sources]
        return self.spark.createDataFrame(sizes, "table_name string, rows bigint")

    # ---- bronze ------------------------------------------------------------
    def current_slot(self) -> str | None:
        if not storage.exists(self.spark, self.builds_path):
            return None
        last = self.spark.read.parquet(self.builds_path).orderBy(F.col("built_at").desc()).select("slot").first()
        return last["slot"] if last else None

    def rebuild_bronze(self, from_layer: str = "raw", sources: tuple[str, ...] = SOURCES) -> str:
        """Rebuild the four bronze tables and their report from all of raw (or landing) into the idle slot.

        Sources that are not named count as empty. Returns the slot that became current.
        """
        layer = self.counted_raw if from_layer == "raw" else self.landed
        read = lambda source: layer(source) if source in sources else self.spark.createDataFrame([], LANDED_SCHEMAS[source])
        return self.write_bronze({
            BRONZE_A: lambda _: B.bronze_feed_a(read(SOURCE_A)),
            BRONZE_B: lambda _: B.bronze_feed_b(read(SOURCE_B)),
            BRONZE_RATES: lambda _: B.bronze_rates(read(SOURCE_RATES)),
            BRONZE_EVENTS: lambda built: B.bronze_events(built[BRONZE_A], built[BRONZE_B]),     # from the stored tables, not recomputed
            REPORT_TABLE: lambda built: monthly_report(built[BRONZE_EVENTS], built[BRONZE_RATES]),
        })

    def write_bronze(self, tables: dict[str, Callable[[dict[str, DataFrame]], DataFrame]]) -> str:
        """Write a complete build into the idle slot, then make it current; each table may use those before it."""
        slot = SLOTS[1] if self.current_slot() == SLOTS[0] else SLOTS[0]
        built: dict[str, DataFrame] = {}
        for name, make in tables.items():
            df = make(built)
            if name != REPORT_TABLE:        # ordered file by file, so no event moves between tasks for it
                df = B.rates_storage_order(df) if name == BRONZE_RATES else B.events_storage_order(df)
            df.write.mode("overwrite").parquet(f"{self.bronze_path(name)}/slot={slot}")
            built[name] = self._slot_table(name, slot)
        commit = self.spark.createDataFrame(
            [(slot, dt.datetime.now(dt.timezone.utc))], "slot string, built_at timestamp")
        commit.coalesce(1).write.mode("append").parquet(self.builds_path)
        self._slot = slot
        log.info("bronze rebuilt into slot %s", slot)
        return slot

    def forget_replaced_bronze(self) -> None:
        """Empty the slot of the build before the current one."""
        current = self.current_slot()
        idle = SLOTS[1] if current == SLOTS[0] else SLOTS[0]
        for name in (*BRONZE_TABLES, REPORT_TABLE):
            storage.empty_folder(self._slot_table(name, current), f"{self.bronze_path(name)}/slot={idle}")

    def _slot_table(self, table: str, slot: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.bronze_path(table)}/slot={slot}")

    def has_bronze(self) -> bool:
        return (self._slot or self.current_slot()) is not None

    def bronze(self, table: str) -> DataFrame:
        """The current build of a bronze table (as of this object's last rebuild, else the log)."""
        slot = self._slot or self.current_slot()
        if slot is None:
            raise FileNotFoundError(f"no bronze build below {self.root}")
        return self._slot_table(table, slot)

    def stored_report(self) -> DataFrame:
        """The report that was stored with the current bronze build."""
        return self.bronze(REPORT_TABLE)

    # ---- gold --------------------------------------------------------------
    def gold_path(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def publish_report_view(self, name: str = REPORT_VIEW) -> DataFrame:
        """Create or replace a catalog view of the report of the current bronze build, in published order.

        Every rebuild stores its report beside the bronze tables and commits both
        at once. The view picks the slot from the build log at read time, so it
        follows later rebuilds, and it outlives the session that made it.
        """
        order = ", ".join(f"{c} ASC NULLS LAST" for c in ("report_month", "platform", "country", "subscription_type"))
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {name} AS SELECT {", ".join(REPORT_COLUMNS)} FROM parquet.`{self.bronze_path(REPORT_TABLE)}`
            WHERE slot = (SELECT max_by(slot, built_at) FROM parquet.`{self.builds_path}`) ORDER BY {order}""")
        return self.spark.table(name)

    def run(self, payloads: DataFrame, records: DataFrame, rate_rows: DataFrame,
            mode: str = "refresh", preview_rows: int = 5, set_aside: bool = False) -> DataFrame:
        """Land, load raw, rebuild bronze, publish the report view, audit and preview.

        A broken record fails the run before raw changes, or with ``set_aside`` goes to the quarantine.
        Re-running on the same input gives the same report in either mode: in
        append mode raw keeps every delivery and the bronze dedupe removes the
        repeats. A stopped run is recovered by running again from the start.
        """
        (self.land_sound if set_aside else self.land_all)(payloads, records, rate_rows)
        self.load_raw(mode)
        self.rebuild_bronze()
        report = self.publish_report_view()
        events, rts = self.bronze(BRONZE_EVENTS), self.bronze(BRONZE_RATES)
        warn_on_dropped(dropped_record_audit(events, rts))
        for row in self.row_counts().collect():
            log.info("%s %s: %d rows", row["layer"], row["table_name"], row["rows"])
        for row in report_preview(report, preview_rows).collect():
            log.info("report preview: %s", row.asDict())
        return report

    def row_counts(self) -> DataFrame:
        """Row count of every table the run produces, landing to gold."""
        rows = [("landing", s, self.landed(s).count()) for s in SOURCES]
        rows += [("raw", f"raw_{s}", self.raw(s).count()) for s in SOURCES]
        rows += [("bronze", t, self.bronze(t).count()) for t in BRONZE_TABLES]
        rows += [("gold", REPORT_VIEW, self.spark.table(REPORT_VIEW).count())]
        return self.spark.createDataFrame(rows, "layer string, table_name string, rows bigint")

    def report(self) -> DataFrame:
        """The report over the current bronze build (DataFrame form of the view)."""
        return monthly_report(self.bronze(BRONZE_EVENTS), self.bronze(BRONZE_RATES))

    def export_report_partitioned(self, report: DataFrame, path: str | None = None) -> str:
        """Write the report as Parquet partitioned by report_month, replacing the folder whole.

        A full overwrite (not a dynamic partition overwrite) so months that
        left the report leave no stale partition behind.
        """
        path = path or f"{self.root}/gold/monthly_report"
        (report.repartition("report_month").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("report_month").parquet(path))
        return path
