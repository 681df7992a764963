"""Payments whose amount does not fit their plan, currency and discount.

The prices of an app are a short list: a list price per plan and the amounts that
its usual discounts leave. They need no configuration, since most payments show
them. An amount that hardly any payment of the same kind has is suspicious: the
price of another plan, a yearly amount on a monthly plan, a shifted decimal point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions.canonical import RENEWED, STARTED
from subledger.operators.fx import bounded_broadcast
from subledger.session import new_work_dir
from subledger.storage import materialize

PLAN = ["platform", "subscription_type", "renewal_period"]
# Payments of the same kind, from the closest comparison to the widest.
KINDS = ([*PLAN, "currency", "discount_code"], [*PLAN, "currency"], PLAN)


def payments(events: DataFrame) -> DataFrame:
    """Starts and renewals with an amount; refunds are no payments."""
    return events.where(F.col("event_type").isin(STARTED, RENEWED) & (F.col("amount") >= 0))


def price_points(events: DataFrame) -> DataFrame:
    """``payments`` per plan, currency, discount and ``price`` (the amount to the cent)."""
    return payments(events).groupBy(*KINDS[0], price().alias("price")).agg(F.count("*").alias("payments"))


def price() -> Column:
    return F.round(F.col("amount").cast("decimal(38,6)"), 2).cast("decimal(38,2)")


def judged_prices(points: DataFrame, least_payments: int) -> DataFrame:
    """Price points with the ``share`` of like payments at that price, and the price most of those have.

    Like payments are those of the same plan, currency and discount code. Where
    they are fewer than ``least_payments``, any discount counts, then any currency.
    The windows run over price points, so their size follows the price list.
    """
    judged, options = points, []
    for i, kind in enumerate(KINDS):
        judged = (judged.withColumn(f"_same{i}", F.sum("payments").over(Window.partitionBy(*kind, "price")))
                  .withColumn(f"_all{i}", F.sum("payments").over(Window.partitionBy(*kind)))
                  .withColumn(f"_most{i}", F.max(F.struct(F.col(f"_same{i}").alias("n"), "price")).over(Window.partitionBy(*kind))))
        options.append(F.struct((F.col(f"_same{i}") / F.col(f"_all{i}")).alias("share"), F.col(f"_all{i}").alias("compared_with"),
                                F.col(f"_most{i}.price").alias("usual")))
    enough = lambda i: F.col(f"_all{i}") >= least_payments
    verdict = F.when(enough(0), options[0]).when(enough(1), options[1]).otherwise(options[2])
    return judged.select(*KINDS[0], "price", (F.col("_same2") / F.col("_all2")).alias("plan_share"), verdict.alias("verdict"))


def suspicious_payments(events: DataFrame, rarest_usual: float = 0.02, least_payments: int = 200) -> DataFrame:
    """Starts and renewals at a price that under ``rarest_usual`` of like payments have.

    ``usual_amount`` is what most like payments cost, ``share`` how many of the
    ``compared_with`` payments have this amount. ``fits_plan`` names another plan of
    the platform in which the amount is usual (the one where it is most so), the
    likely mix-up. ``monthly_error`` is what the difference adds to a month's
    revenue in the payment's currency. NULL plans, currencies and discounts are
    kinds of their own; payments without an amount are not judged.
    """
    points = materialize(price_points(events), f"{new_work_dir(events.sparkSession, 'prices')}/points")
    judged = judged_prices(points, least_payments)
    plan = F.concat_ws(" ", "subscription_type", "renewal_period")
    usual = (judged.where(F.col("plan_share") >= rarest_usual).groupBy(F.col("platform").alias("_p"), F.col("price").alias("_price"))
             .agg(F.max_by(plan, F.struct("plan_share", plan)).alias("fits_plan")))
    odd = (judged.where(F.col("verdict.share") < rarest_usual)
           .join(usual, (F.col("platform") == F.col("_p")) & (F.col("price") == F.col("_price")), "left")
           .select(*(F.col(c).alias(f"_{c}") for c in [*KINDS[0], "price"]), "verdict.*",
                   F.when(F.col("fits_plan") != plan, F.col("fits_plan")).alias("fits_plan")))
    same = price() == F.col("_price")
    for c in KINDS[0]:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    months = F.when(F.col("renewal_period") == F.lit("yearly"), F.lit(12)).otherwise(F.lit(1))
    return payments(events).join(bounded_broadcast(odd), same).select(
        "platform", "event_id", "event_timestamp", "customer_uuid", "subscription_type", "renewal_period", "currency",
        "discount_code", "amount", F.col("usual").cast("double").alias("usual_amount"), "share", "compared_with", "fits_plan",
        ((F.col("amount") - F.col("usual").cast("double")) / months).alias("monthly_error"))
