"""Small hand-made deliveries (invented for the tests) and helpers to build them."""

from __future__ import annotations

import json

from subledger.schemas import FEED_A_KEYS, FEED_B_COLUMNS

A_COLUMNS = ["event_id", "event_timestamp", "event_type", "country_code", "subscription_type",
             "renewal_period", "currency", "amount", "processing_status"]

# Worked example, platform A: invented events covering copies, aliases, a
# later failed version, a missing rate, a missing currency and a month change.
EXAMPLE_A = [
    ("a1", "2025-02-10 10:00:00", "SUBSCRIPTION_STARTED", "DE", "premium", "monthly", "EUR", "10.00", "completed"),
    ("a1", "2025-02-10 10:00:00", "SUBSCRIPTION_STARTED", "DE", "premium", "monthly", "EUR", "10.00", "completed"),
    ("a2", "2025-02-11 10:00:00", "subscription_renewed", "DE", "premium", "yearly", "Euro", "120.00", "COMPLETED"),
    ("a3", "2025-02-12 10:00:00", "SUBSCRIPTION_CANCELLED", "DE", "premium", "monthly", "eur", "10.00", "completed"),
    ("a4", "2025-02-13 10:00:00", "SUBSCRIPTION_STARTED", "", "standard", "monthly", "USD", "5.00", "completed"),
    ("a4", "2025-03-13 10:00:00", "SUBSCRIPTION_STARTED", "", "standard", "monthly", "USD", "7.00", "failed"),
    ("a5", "2025-02-14 10:00:00", "SUBSCRIPTION_STARTED", "GB", "standard", "monthly", "GBP", "8.00", "completed"),
    ("a6", "2025-02-15 10:00:00", "SUBSCRIPTION_STARTED", "DE", "standard", "monthly", "", "9.00", "completed"),
    ("a7", "2025-02-20 10:00:00", "SUBSCRIPTION_RENEWED", "FR", "standard", "monthly", "EUR", "4.00", "completed"),
    ("a7", "2025-03-02 10:00:00", "SUBSCRIPTION_RENEWED", "FR", "standard", "monthly", "EUR", "6.00", "completed"),
    ("a8", "2025-03-05 10:00:00", "SUBSCRIPTION_STARTED", "FR", "premium", "monthly", "EUR", "", "completed"),
    ("a9", "2025-03-06 10:00:00", "SUBSCRIPTION_STARTED", "DE", "premium", "monthly", "EUR", "10.00", "pending"),
]

B_COLUMNS = ["id", "ts", "tz", "type", "ctry", "plan", "ccy", "price"]

# Worked example, platform B: invented records in local wall-clock time.
EXAMPLE_B = [
    ("b1", "2025-02-28 20:00:00", "PST", "new", "US", "premium_yearly", "USD", "240.00"),
    ("b1", "2025-02-28 20:00:00", "PST", "new", "US", "premium_yearly", "USD", "240.00"),
    ("b2", "2025-03-01 08:00:00", "JST", "RENEW", "JP", "standard_monthly", "USD", "10.00"),
    ("b3", "2025-03-15 12:00:00", "EST", "cancel", "US", "premium_monthly", "USD", "20.00"),
    ("b4", "2025-03-20 12:00:00", "GMT", "upgrade", "", "Premium_Monthly", "USD", "10.00"),
    ("b5", "2025-02-01 00:30:00", "CET", "NEW", "DE", "standard_monthly", "USD", "10.00"),
    ("a1", "2025-02-10 12:00:00", "CST", "new", "US", "standard_monthly", "USD", "10.00"),
]

EXAMPLE_RATES = [("2025-02-01", "USD", "0.92"), ("2025-03-01", "USD", "0.91"), ("2025-03-01", "USD", "0.91")]

EXAMPLE_REPORT = [
    ("2025-02-01", "apfel", "premium", "DE", 1, 1, 1, 20.00),
    ("2025-02-01", "apfel", "standard", "unknown", 1, 0, 0, 4.60),
    ("2025-02-01", "fenster", "standard", "JP", 0, 1, 0, 9.20),
    ("2025-02-01", "fenster", "standard", "US", 1, 0, 0, 9.20),
    ("2025-03-01", "apfel", "premium", "FR", 1, 0, 0, None),
    ("2025-03-01", "apfel", "standard", "FR", 0, 1, 0, 6.00),
    ("2025-03-01", "fenster", "premium", "US", 1, 0, 1, 18.20),
    ("2025-03-01", "fenster", "unknown", "unknown", 0, 0, 0, 9.10),
]


def element(values: dict) -> dict:
    """A platform A element with every declared key, blanks for the ones not given."""
    out = {k: "" for k in FEED_A_KEYS}
    out.update(values)
    for k in ("amount", "tax_amount"):
        if out[k] not in ("", None):
            try:
                out[k] = float(out[k])
            except (TypeError, ValueError):
                pass
    return out


def envelope(elements: list[dict]) -> str:
    return json.dumps({"events": elements, "count": len(elements)})


def payload_rows(rows: list[tuple], columns=A_COLUMNS, per_envelope: int = 5) -> list[tuple]:
    """(payload_id, received_at, body) rows holding the given events."""
    import datetime as dt
    els = [element(dict(zip(columns, r))) for r in rows]
    out = []
    for i in range(0, max(len(els), 1), per_envelope):
        out.append((i, dt.datetime(2025, 4, 1), envelope(els[i:i + per_envelope])))
    return out


def record_rows(rows: list[tuple], columns=B_COLUMNS) -> list[tuple]:
    """Full 26-column text records, blanks for the columns not given."""
    out = []
    for r in rows:
        d = dict(zip(columns, r))
        out.append(tuple(d.get(c, "") for c in FEED_B_COLUMNS))
    return out
