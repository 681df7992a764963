"""DuckDB SQL restatements of the landed tables, for the tests.

Each ``*_SQL`` constant in the plan modules is a complete DuckDB query over
the delivered tables ``feed_a_payloads``, ``feed_b_records`` and
``fx_rate_rows``. They restate the job definitions independently of the Spark
code and serve as its tests. The landed tables are common table
expressions defined here; a query appends its own CTEs and final SELECT.
"""

from __future__ import annotations

from subledger.functions.cleaning import NULL_TOKENS, ZONE_ABBREVIATIONS
from subledger.schemas import FEED_A_KEYS, FEED_B_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
ZONE_CASE_SQL = "CASE tz " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in ZONE_ABBREVIATIONS.items()) + " END"
_ELEMENT = "{" + ", ".join(f'"{k}": "VARCHAR"' for k in FEED_A_KEYS) + "}"


def _a_col(k: str) -> str:
    v = f"nullif({k}, '')"
    if k in ("event_timestamp", "customer_created_at"):
        return f"timezone('UTC', CAST({v} AS TIMESTAMPTZ)) AS {k}"
    if k in ("amount", "tax_amount"):
        return f"CAST({v} AS DOUBLE) AS {k}"
    return f"{v} AS {k}"


def _b_clean(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _b_col(c: str) -> str:
    if c in ("ts", "signup_ts"):
        return (f"timezone('UTC', timezone(zone, strptime({c}, '%Y-%m-%d %H:%M:%S'))) AS {c}")
    if c in ("price", "tax"):
        return f"CAST({c} AS DOUBLE) AS {c}"
    if c == "legacy_flag":
        return ("CASE lower(legacy_flag) WHEN 'true' THEN true WHEN 'false' THEN false END "
                "AS legacy_flag")
    return c


_A_REST = [k for k in FEED_A_KEYS if k not in ("event_id", "event_timestamp")]
_B_REST = [c for c in FEED_B_COLUMNS if c not in ("id", "ts")]

LANDED_CTES = f"""
a_elements AS (
  SELECT payload_id, received_at,
         unnest(from_json(body, '{{"events": [{_ELEMENT}]}}').events, recursive := true)
  FROM feed_a_payloads
),
landed_a_delivered AS (
  SELECT payload_id, received_at, {", ".join(_a_col(k) for k in FEED_A_KEYS)} FROM a_elements
),
landed_a AS (SELECT {", ".join(FEED_A_KEYS)} FROM landed_a_delivered),
b_text AS (SELECT {", ".join(_b_clean(c) for c in FEED_B_COLUMNS)} FROM feed_b_records),
landed_b AS (
  SELECT {", ".join(_b_col(c) for c in FEED_B_COLUMNS)}
  FROM (SELECT *, {ZONE_CASE_SQL} AS zone FROM b_text)
),
landed_rates AS (
  SELECT CAST(strptime(date, '%Y-%m-%d') AS TIMESTAMP) AS date, currency,
         CAST(rate_to_eur AS DOUBLE) AS rate_to_eur
  FROM (SELECT {", ".join(_b_clean(c) for c in ("date", "currency", "rate_to_eur"))} FROM fx_rate_rows)
)"""


def with_layers(select: str, extra_ctes: str = "") -> str:
    """A full DuckDB query: the landed tables, optional extra CTEs, then ``select``."""
    extra = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {LANDED_CTES}{extra}\n{select}"
