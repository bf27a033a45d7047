"""martlet: customer and order reporting marts on Spark.

The package turns raw vehicle-shop and marketplace tables into reporting marts
(per-model order totals, customer lifetime value, payment totals, order counts and
value segments), keeps stored marts current with keyed upserts, lookback refreshes,
backfills and streaming refreshes, and checks inputs and results with audits.

Layout:

- ``sources``: reading source tables (schema checks, namespaced names) and the
  versioned mart store (replace, upsert, resumable run tags).
- ``functions``: column expressions shared by the marts (segments, identities).
- ``operators``: reusable relational building blocks (null filters, interval
  filters, distributed global windows, sketches, audits).
- ``plans``: the marts and reports, one function per query, plus the jobs that
  audit and store them.
- ``streaming``: Structured Streaming jobs that keep marts current as files arrive.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

# Version of the stored layouts (mart tables, ledgers, stream checkpoints); stores
# of different versions never share folders.
STORE_LAYOUT_VERSION = "2"
