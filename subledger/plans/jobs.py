"""Runnable jobs over a folder of delivered tables.

Each job takes a SparkSession and ``tables_dir``, a folder holding the three
delivered tables as Parquet (``feed_a_payloads``, ``feed_b_records``,
``fx_rate_rows``), and returns a DataFrame. Jobs that must validate the
deliveries first land them into a fresh work folder below the shared
``spark.checkpoint.dir``: the landing write evaluates every value, so a bad
value fails the job even when the rest of the job would never read it, and
later steps read the typed Parquet instead of re-parsing JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.plans import audit_trail
from subledger.plans import bronze as B
from subledger.plans import corrections
from subledger.plans import dims as D
from subledger.plans import lifecycle as L
from subledger.plans import money as M
from subledger.plans import prices
from subledger.plans import profiling as P
from subledger.plans import quality as Q
from subledger.plans import releases
from subledger.plans import report as R
from subledger.plans import retention
from subledger.plans.lakehouse import (
    BRONZE_A, BRONZE_B, BRONZE_EVENTS, BRONZE_RATES, REPORT_VIEW, Lakehouse, SOURCES,
)
from subledger.schemas import FEED_A_KEYS, REPORT, SOURCE_A, SOURCE_B, SOURCE_RATES
from subledger import storage
from subledger.session import configure_session, new_work_dir
from subledger.sources import feed_a

PAYLOADS, RECORDS, RATE_ROWS = "feed_a_payloads", "feed_b_records", "fx_rate_rows"
REFUND_NOTICES = "refund_notices"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def new_lakehouse(spark: SparkSession, label: str) -> Lakehouse:
    return Lakehouse(configure_session(spark), new_work_dir(spark, label))


def landed_lakehouse(spark: SparkSession, tables_dir: str, sources=SOURCES, label: str = "job") -> Lakehouse:
    """A fresh lakehouse with the requested sources validated and landed."""
    lh = new_lakehouse(spark, label)
    if SOURCE_A in sources:
        lh.land_feed_a(read_table(spark, tables_dir, PAYLOADS))
    if SOURCE_B in sources:
        lh.land_feed_b(read_table(spark, tables_dir, RECORDS))
    if SOURCE_RATES in sources:
        lh.land_rates(read_table(spark, tables_dir, RATE_ROWS))
    return lh


class Layers:
    """Landed and bronze DataFrames of one set of deliveries.

    Bronze comes from the lakehouse's stored bronze build when that build is
    current for the delivered tables, else it is derived lazily from the
    landings.
    """

    def __init__(self, lh: Lakehouse, stored_bronze: bool = False):
        self.lh = lh
        self.stored_bronze = stored_bronze

    def landed(self, source: str) -> DataFrame:
        return self.lh.landed(source)

    def _stored(self, table: str):
        return self.lh.bronze(table) if self.stored_bronze else None

    @property
    def bronze_a(self) -> DataFrame:
        stored = self._stored(BRONZE_A)
        return stored if stored is not None else B.bronze_feed_a(self.landed(SOURCE_A))

    @property
    def bronze_b(self) -> DataFrame:
        stored = self._stored(BRONZE_B)
        return stored if stored is not None else B.bronze_feed_b(self.landed(SOURCE_B))

    @property
    def events(self) -> DataFrame:
        stored = self._stored(BRONZE_EVENTS)
        return stored if stored is not None else B.bronze_events(self.bronze_a, self.bronze_b)

    @property
    def rates(self) -> DataFrame:
        stored = self._stored(BRONZE_RATES)
        return stored if stored is not None else B.bronze_rates(self.landed(SOURCE_RATES))


class _Staging:
    """One application's validated landings of one table folder, and its bronze build."""

    def __init__(self, lh: Lakehouse):
        self.lh = lh
        self.landed_prints: dict[str, tuple] = {}
        self.bronze_prints: dict[str, tuple] | None = None


# Validated landings per application and input folder.
_STAGED: dict[tuple, _Staging] = {}
_TABLE_OF = {SOURCE_A: PAYLOADS, SOURCE_B: RECORDS, SOURCE_RATES: RATE_ROWS}


def staged_layers(spark: SparkSession, tables_dir: str, sources=SOURCES) -> Layers:
    """Landed (and, for all three sources, bronze) tables shared by the read-only jobs.

    Landing is deterministic in its input, so read-only jobs over the same
    delivered tables reuse one validated landing per source, and one bronze
    build made from all three, per application. Each input is fingerprinted
    (size, file count, modification time); a changed input is landed again
    and bronze rebuilt. Only the requested sources are landed, so a job over
    one feed never fails on another feed's bad values.
    """
    configure_session(spark)
    base = tables_dir.rstrip("/")
    key = (spark.sparkContext.applicationId, base)
    st = _STAGED.get(key)
    if st is None:
        st = _STAGED[key] = _Staging(new_lakehouse(spark, "staged"))
    prints = {s: storage.fingerprint(spark, f"{base}/{_TABLE_OF[s]}.parquet") for s in SOURCES}
    for s in sources:
        if st.landed_prints.get(s) != prints[s] or not storage.committed(spark, st.lh.landing_path(s)):
            st.landed_prints.pop(s, None)
            land = {SOURCE_A: st.lh.land_feed_a, SOURCE_B: st.lh.land_feed_b, SOURCE_RATES: st.lh.land_rates}[s]
            land(read_table(spark, base, _TABLE_OF[s]))
            st.landed_prints[s] = prints[s]
    if set(sources) == set(SOURCES) and st.bronze_prints != prints:
        st.lh.rebuild_bronze(from_layer="landing")
        st.bronze_prints = dict(prints)
    return Layers(st.lh, stored_bronze=st.bronze_prints == prints)


def staged(spark: SparkSession, tables_dir: str) -> Lakehouse:
    """The shared lakehouse with all three sources landed and bronze built."""
    return staged_layers(spark, tables_dir, SOURCES).lh


def layers(spark: SparkSession, tables_dir: str, sources=SOURCES, label: str = "job") -> Layers:
    """Landed and bronze frames of the requested delivered tables (shared, validated)."""
    return staged_layers(spark, tables_dir, sources)


# ---- landing and raw -------------------------------------------------------

def land_feed_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform A envelopes flattened, typed and landed as Parquet."""
    return landed_lakehouse(spark, tables_dir, (SOURCE_A,), "land-a").landed(SOURCE_A)


def land_feed_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform B records typed, converted to UTC and landed as Parquet."""
    return landed_lakehouse(spark, tables_dir, (SOURCE_B,), "land-b").landed(SOURCE_B)


def land_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchange-rate rows typed and landed as Parquet."""
    return landed_lakehouse(spark, tables_dir, (SOURCE_RATES,), "land-rates").landed(SOURCE_RATES)


def _sources(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, PAYLOADS), read_table(spark, tables_dir, RECORDS),
            read_table(spark, tables_dir, RATE_ROWS))


def land_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all three sources in one run; rows held by each landing."""
    return new_lakehouse(spark, "land-all").land_all(*_sources(spark, tables_dir))


def load_raw_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw table sizes after appending the same landings twice (every duplicate kept)."""
    lh = new_lakehouse(spark, "raw-append")
    lh.land_all(*_sources(spark, tables_dir))
    lh.load_raw("append")
    return lh.load_raw("append")


def load_raw_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw table sizes after refreshing twice: always equal to the landings."""
    lh = new_lakehouse(spark, "raw-refresh")
    lh.land_all(*_sources(spark, tables_dir))
    lh.load_raw("refresh")
    return lh.load_raw("refresh")


# ---- bronze ----------------------------------------------------------------

def _built(spark: SparkSession, tables_dir: str, label: str) -> Lakehouse:
    """The shared landing with its four stored bronze tables, built once from it."""
    return staged(configure_session(spark), tables_dir)


def _raw_lakehouse(spark: SparkSession, tables_dir: str, sources: tuple[str, ...]) -> Lakehouse:
    """A fresh lakehouse with only the given sources landed and loaded, so other feeds cannot fail the job."""
    lh = landed_lakehouse(spark, tables_dir, sources, "bronze")
    lh.load_raw("refresh", sources)
    return lh


def bronze_feed_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical platform A events, rebuilt from raw and stored."""
    lh = _raw_lakehouse(spark, tables_dir, (SOURCE_A,))
    return _stored(lh, B.events_storage_order(B.bronze_feed_a(lh.raw(SOURCE_A))), BRONZE_A, "bronze")


def bronze_feed_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical platform B events, rebuilt from raw and stored."""
    lh = _raw_lakehouse(spark, tables_dir, (SOURCE_B,))
    return _stored(lh, B.events_storage_order(B.bronze_feed_b(lh.raw(SOURCE_B))), BRONZE_B, "bronze")


def bronze_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rate table, rebuilt from raw and stored."""
    lh = _raw_lakehouse(spark, tables_dir, (SOURCE_RATES,))
    return _stored(lh, B.rates_storage_order(B.bronze_rates(lh.raw(SOURCE_RATES))), BRONZE_RATES, "bronze")


def bronze_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unified event table of both platforms; all four bronze tables are rebuilt from raw."""
    lh = _raw_lakehouse(spark, tables_dir, SOURCES)
    lh.rebuild_bronze()
    return lh.bronze(BRONZE_EVENTS)


# ---- report ----------------------------------------------------------------

def monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly acquisitions / renewals / cancellations / MRR report."""
    lay = layers(spark, tables_dir, label="report")
    return R.monthly_report(lay.events, lay.rates)


def report_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly report over all sound records; broken ones are stored in the quarantine for repair."""
    lh = new_lakehouse(spark, "quarantined")
    lh.land_sound(*_sources(spark, tables_dir))
    lay = Layers(lh)
    return R.monthly_report(lay.events, lay.rates)


def dropped_record_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events lost from the report for want of a rate (warns above 0)."""
    lay = layers(spark, tables_dir, label="audit")
    audit = R.dropped_record_audit(lay.events, lay.rates)
    R.warn_on_dropped(audit)
    return audit


def report_preview(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """First ``n`` report rows in published order."""
    return R.report_preview(monthly_report(spark, tables_dir), n)


def publish_report_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build bronze, publish the ``gold_cfo_report`` view and read it."""
    return _built(spark, tables_dir, "publish").publish_report_view()


def report_in_new_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published report as a session that starts later reads it by name, numbered in the order it arrives."""
    lh = _built(spark, tables_dir, "publish")
    lh.publish_report_view()
    later = configure_session(spark.newSession())
    rows = later.table(REPORT_VIEW).withColumn("_arrived", F.monotonically_increasing_id())
    position = F.row_number().over(Window.orderBy("_arrived")).cast("long")      # months times countries: a small table
    path = lh.gold_path("report_positions")
    rows.select(position.alias("position"), *R.REPORT_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def end_to_end_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main run in refresh mode; returns the published report."""
    return new_lakehouse(spark, "run-refresh").run(*_sources(spark, tables_dir), mode="refresh")


def row_counts_per_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of every table after one refresh run."""
    lh = new_lakehouse(spark, "row-counts")
    lh.run(*_sources(spark, tables_dir), mode="refresh")
    return lh.row_counts()


def export_report_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the report partitioned by month (twice, as a re-run would) and read it back."""
    lh = _built(spark, tables_dir, "export")
    path = lh.export_report_partitioned(lh.report())
    lh.export_report_partitioned(lh.report(), path)
    return spark.read.schema(REPORT).parquet(path).select(*R.REPORT_COLUMNS)


def fact_subscription_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored event fact table: every event and rate pair with its MRR term."""
    lh = _built(spark, tables_dir, "fact-events")
    fact = R.fact_subscription_events(lh.bronze(BRONZE_EVENTS), lh.bronze(BRONZE_RATES))
    path = f"{lh.root}/gold/fact_subscription_events"
    fact.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def mrr_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: bronze rows vs reported, unconverted and NULL-currency pairs; MRR."""
    lay = layers(spark, tables_dir, label="reconcile")
    return R.mrr_reconciliation(lay.events, lay.rates)


def report_audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event and rate that the monthly report counts, with the delivery that brought it."""
    lay = layers(spark, tables_dir, (SOURCE_B, SOURCE_RATES), label="audit-trail")      # versions are chosen anew, so no bronze build
    delivered = new_lakehouse(spark, "audit-trail").trace_feed_a(read_table(spark, tables_dir, PAYLOADS))
    return audit_trail.report_audit_trail(delivered, lay.landed(SOURCE_B), lay.rates)


def _stored(lh: Lakehouse, df: DataFrame, name: str, layer: str = "gold") -> DataFrame:
    """Write ``df`` as table ``name`` of a layer of the lakehouse and read it back."""
    path = f"{lh.root}/{layer}/{name}"
    df.write.mode("overwrite").parquet(path)
    return lh.spark.read.parquet(path)


# ---- profiling of the landed sources ---------------------------------------

def _landed_frames(lay: Layers) -> dict[str, DataFrame]:
    return {s: lay.landed(s) for s in SOURCES}


def repeated_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids delivered more than once per platform."""
    lay = layers(spark, tables_dir, (SOURCE_A, SOURCE_B), "repeated-ids")
    return P.repeated_event_ids(lay.landed(SOURCE_A), lay.landed(SOURCE_B))


def repeated_session_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform A session ids shared by several delivered rows."""
    return P.repeated_session_ids(layers(spark, tables_dir, (SOURCE_A,), "repeated-sessions").landed(SOURCE_A))


def repeated_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform A customers with more than two delivered rows."""
    return P.repeated_customers(layers(spark, tables_dir, (SOURCE_A,), "repeated-customers").landed(SOURCE_A))


def rows_with_repeated_event_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct platform A rows whose event id repeats."""
    return P.rows_with_repeated_event_id(layers(spark, tables_dir, (SOURCE_A,), "repeated-rows").landed(SOURCE_A))


def duplicate_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus exact copies per landed source."""
    return P.duplicate_row_count(_landed_frames(layers(spark, tables_dir, label="copies")))


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform B landed records without exact copies."""
    return P.distinct_rows(layers(spark, tables_dir, (SOURCE_B,), "distinct").landed(SOURCE_B))


def column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-NULL values per column of each landed source."""
    return P.column_cardinality(_landed_frames(layers(spark, tables_dir, label="cardinality")))


def approx_column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct counts per column of each landed source."""
    return P.column_cardinality(_landed_frames(layers(spark, tables_dir, label="approx-card")), approximate=True)


def value_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values and row counts of the report's category columns."""
    return P.value_domain(_landed_frames(layers(spark, tables_dir, label="domain")))


def column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive statistics of numeric and time columns."""
    return P.summary(_landed_frames(layers(spark, tables_dir, label="summary")))


def column_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, non-NULL count and row count of every landed column."""
    return P.column_completeness(_landed_frames(layers(spark, tables_dir, label="completeness")))


def rows_with_value(spark: SparkSession, tables_dir: str, value: str = "GBP") -> DataFrame:
    """Platform A rows in a suspect currency (GBP by default)."""
    from subledger.operators.profile import rows_with_value as pick
    return pick(layers(spark, tables_dir, (SOURCE_A,), "rows-with-value").landed(SOURCE_A), "currency", value)


def feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field of both raw feeds, before typing: rows, missing, blank, distinct, longest."""
    elements = feed_a.envelope_elements(read_table(spark, tables_dir, PAYLOADS))
    return P.feed_profile(elements, read_table(spark, tables_dir, RECORDS))


def feed_a_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform A keys that are missing, unexpected or of the wrong JSON kind."""
    elements = feed_a.element_variants(read_table(spark, tables_dir, PAYLOADS))
    return Q.schema_drift(elements, FEED_A_KEYS, feed_a.NUMERIC_KEYS)


def envelope_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes whose declared count is missing, not an integer, or wrong."""
    return Q.envelope_count_check(read_table(spark, tables_dir, PAYLOADS))


def ingest_validation_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine table of every delivered value strict landing would reject."""
    lh = new_lakehouse(spark, "quarantine")
    elements = feed_a.envelope_elements(read_table(spark, tables_dir, PAYLOADS))
    bad = Q.ingest_validation_failures(elements, read_table(spark, tables_dir, RECORDS),
                                       read_table(spark, tables_dir, RATE_ROWS))
    return _stored(lh, bad, "ingest_validation_failures")


def timezone_month_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone: platform B records whose month changes when converted to UTC."""
    staged_layers(spark, tables_dir, (SOURCE_B,))
    return Q.timezone_month_shift(read_table(spark, tables_dir, RECORDS))


def late_event_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform A events delivered after their month closed, per event month."""
    staged_layers(spark, tables_dir, (SOURCE_A,))
    delivered = feed_a.land_feed_a_with_delivery(read_table(spark, tables_dir, PAYLOADS))
    return Q.late_event_restatements(delivered)


def batch_delivery_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per platform B batch: records, exact copies, re-sent and late rows."""
    return Q.batch_delivery_profile(layers(spark, tables_dir, (SOURCE_B,), "batches").landed(SOURCE_B))


def event_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered in several versions, first and kept amounts."""
    lay = layers(spark, tables_dir, (SOURCE_A, SOURCE_B), "revisions")
    return Q.event_revision_history(lay.landed(SOURCE_A), lay.landed(SOURCE_B), lay.bronze_a, lay.bronze_b)


def release_failure_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed attempts per app version, compared with the release before."""
    return releases.release_failure_check(layers(spark, tables_dir, (SOURCE_A,), "releases").landed(SOURCE_A))


# ---- checks over bronze ----------------------------------------------------

def fx_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency-months with events but no usable rate."""
    lay = layers(spark, tables_dir, label="fx-gaps")
    return Q.fx_coverage_gaps(lay.events, lay.rates)


def rate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency-months whose delivered rates are ambiguous."""
    return Q.rate_conflicts(layers(spark, tables_dir, (SOURCE_RATES,), "rate-conflicts").landed(SOURCE_RATES))


def excluded_event_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, share of bronze events the report excludes."""
    lay = layers(spark, tables_dir, label="excluded")
    return Q.excluded_event_share(lay.events, lay.rates)


def data_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest event and delivery per platform."""
    lay = layers(spark, tables_dir, (SOURCE_A, SOURCE_B), "freshness")
    return Q.data_freshness(lay.events, read_table(spark, tables_dir, PAYLOADS),
                            read_table(spark, tables_dir, RECORDS))


def cross_platform_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids used by both platforms."""
    lay = layers(spark, tables_dir, (SOURCE_A, SOURCE_B), "collisions")
    return Q.cross_platform_id_collisions(lay.bronze_a, lay.bronze_b)


def unique_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze keys are unique."""
    lh = _built(spark, tables_dir, "unique")
    return Q.unique_key_check(lh.bronze(BRONZE_EVENTS), lh.bronze(BRONZE_RATES))


def not_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the bronze columns the report depends on."""
    return Q.not_null_check(layers(spark, tables_dir, (SOURCE_A, SOURCE_B), "not-null").events)


def accepted_values_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze values outside the accepted domains."""
    return Q.accepted_values_check(layers(spark, tables_dir, (SOURCE_A, SOURCE_B), "accepted").events)


def currency_relationship_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event currencies absent from the rate table."""
    lay = layers(spark, tables_dir, label="currency-rel")
    return Q.currency_relationship_check(lay.events, lay.rates)


# ---- star schema -----------------------------------------------------------

def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension, stored."""
    lay = layers(spark, tables_dir, (SOURCE_A, SOURCE_B), "dim-customer")
    return _stored(lay.lh, D.dim_customer(lay.events), "dim_customer")


def dim_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan dimension, stored."""
    lay = layers(spark, tables_dir, (SOURCE_A, SOURCE_B), "dim-plan")
    return _stored(lay.lh, D.dim_plan(lay.events), "dim_plan")


def dim_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country dimension, stored."""
    lay = layers(spark, tables_dir, (SOURCE_A, SOURCE_B), "dim-country")
    return _stored(lay.lh, D.dim_country(lay.events), "dim_country")


def dim_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency dimension with rate coverage, stored."""
    lay = layers(spark, tables_dir, label="dim-currency")
    return _stored(lay.lh, D.dim_currency(lay.events, lay.rates), "dim_currency")


def fact_exchange_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate evolution fact, stored."""
    lay = layers(spark, tables_dir, (SOURCE_RATES,), "fact-rates")
    return _stored(lay.lh, D.fact_exchange_rates(lay.rates), "fact_exchange_rates")


# ---- approximate profiles --------------------------------------------------

def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-estimated distinct customers per month and platform."""
    return P.approx_distinct_customers(layers(spark, tables_dir, (SOURCE_A, SOURCE_B), "approx-cust").events)


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate amount quantiles per platform and currency."""
    return P.approx_amount_quantiles(layers(spark, tables_dir, (SOURCE_A, SOURCE_B), "approx-q").events)


def heavy_hitter_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers holding at least 1% of a platform's events."""
    return P.heavy_hitter_customers(layers(spark, tables_dir, (SOURCE_A, SOURCE_B), "heavy").events)


# ---- lifecycle -------------------------------------------------------------

def subscription_coverage_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The span each start or renewal pays for."""
    return L.subscription_coverage_intervals(layers(spark, tables_dir, (SOURCE_A, SOURCE_B), "coverage").events)


def end_of_month_mrr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MRR of subscriptions active at each month end."""
    lay = layers(spark, tables_dir, label="eom-mrr")
    return L.end_of_month_mrr(lay.events, lay.rates)


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids of both platforms grouped by shared e-mail addresses."""
    return L.customer_identity_clusters(layers(spark, tables_dir, (SOURCE_A, SOURCE_B), "identity").events)


def report_from_deliveries(spark: SparkSession, payloads: DataFrame, records: DataFrame,
                           rate_rows: DataFrame, label: str = "report") -> DataFrame:
    """The monthly report of one set of deliveries (landed into a fresh work folder)."""
    lh = new_lakehouse(spark, label)
    lh.land_all(payloads, records, rate_rows)
    lay = Layers(lh)
    return R.monthly_report(lay.events, lay.rates)


def churn_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running subscriptions scored for the chance their next event is a cancellation."""
    from subledger.plans.churn import churn_propensity as score_running
    return score_running(layers(spark, tables_dir, (SOURCE_A, SOURCE_B), "churn").events)


def mrr_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly MRR bridge per platform: opening, new, reactivation, expansion, contraction, churn, closing."""
    lay = layers(spark, tables_dir, label="mrr-movements")
    return L.mrr_movements(lay.events, lay.rates)


def fx_effect_on_mrr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly MRR changes of continuing customers, split into exchange rates and their own doing."""
    lay = layers(spark, tables_dir, label="fx-effect")
    return retention.fx_effect_on_mrr(lay.events, lay.rates)


def net_revenue_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the MRR of a year ago that the same customers still bring."""
    lay = layers(spark, tables_dir, label="net-retention")
    return retention.net_revenue_retention(lay.events, lay.rates)


def suspicious_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose amount does not fit their plan, currency and discount."""
    return prices.suspicious_payments(layers(spark, tables_dir, (SOURCE_A, SOURCE_B), "prices").events)


def mrr_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-of-month MRR per platform for the next twelve months."""
    from subledger.plans import forecast
    lay = layers(spark, tables_dir, label="forecast")
    return forecast.mrr_forecast(forecast.mrr_series(L.end_of_month_mrr(lay.events, lay.rates), lay.events))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-payment month's customers still paying N months later."""
    return L.cohort_retention(layers(spark, tables_dir, (SOURCE_A, SOURCE_B), "retention").events)


# ---- tax and refunds -------------------------------------------------------

def tax_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax collected per month and country in EUR."""
    lay = layers(spark, tables_dir, label="tax")
    return M.tax_report(lay.events, lay.rates)


def refund_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds per month, platform and currency; each refund's reversed payments are stored."""
    lay = layers(spark, tables_dir, label="refunds")
    pairs = M.refunded_payments(lay.events, lay.rates, read_table(spark, tables_dir, REFUND_NOTICES))
    return M.refund_report(lay.events, lay.rates, _stored(lay.lh, pairs, "refunded_payments"))


def missing_rate_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months without an exchange rate, and the MRR they would bring at the last known one (warns where none is known)."""
    lay = layers(spark, tables_dir, label="rate-fallback")
    fallback = _stored(lay.lh, M.missing_rate_fallback(lay.events, lay.rates), "missing_rate_fallback")
    M.warn_without_earlier_rate(fallback)
    return fallback


def deferred_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue charged, earned and deferred per platform and month."""
    lay = layers(spark, tables_dir, label="deferred")
    return M.deferred_revenue(lay.events, lay.rates)


def uncollected_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform A payments that never completed, and how many of those customers paid later."""
    landed = layers(spark, tables_dir, (SOURCE_A,), "uncollected").landed(SOURCE_A)
    return M.uncollected_payments(landed, B.bronze_feed_a(landed))


def acquisition_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, renewals and revenue by affiliate (platform A) and campaign (platform B) of the first start."""
    lay = layers(spark, tables_dir, label="channels")
    a = lay.bronze_a.withColumn("channel", F.col("affiliate_id"))
    b = B.bronze_feed_b(lay.landed(SOURCE_B), also=("campaign_src",)).withColumnRenamed("campaign_src", "channel")
    return M.acquisition_channels(a.unionByName(b), lay.rates)


# ---- corrections -----------------------------------------------------------

def withdraw_batches(spark: SparkSession, tables_dir: str, first_batch: str = "fb-20250301-00",
                     last_batch: str = "fb-20250331-23") -> DataFrame:
    """Rebuild bronze without a range of platform B batches and list the events that changes; raw keeps them."""
    lh = _raw_lakehouse(spark, tables_dir, (SOURCE_B,))
    lh.rebuild_bronze(sources=(SOURCE_B,))
    before = lh.bronze(BRONZE_B)
    lh.withdraw_batches(first_batch, last_batch)
    lh.rebuild_bronze(sources=(SOURCE_B,))
    return _stored(lh, corrections.changed_events(before, lh.bronze(BRONZE_B)), "withdrawn_events")
