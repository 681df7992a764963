"""subledger: subscription revenue ledger built on Spark DataFrames.

Lands platform A JSON envelopes, platform B CSV records and an exchange-rate
file as typed Parquet, deduplicates them into one canonical event table,
converts amounts to EUR by monthly rates, and reports acquisitions,
renewals, cancellations and monthly recurring revenue (MRR), together with
profiling, data-quality and streaming jobs over the same tables.
"""

from subledger.session import configure_session, shared_root

__all__ = ["configure_session", "shared_root"]
