"""marketframe: daily market-data analytics on Spark.

The package turns a raw daily bar feed, symbol lists, order ledgers, model
portfolios and outside fund series into the tables an analyst works from:
an aligned and gap-filled price panel, returns and risk statistics,
Bollinger indicators, price-level and band events with their event studies,
generated order ledgers, ledger valuations against a benchmark, and a
distributed search over portfolio allocations.

Layout:

* ``sources``   - declared-schema readers, cleaning and validation of the raw
  tables, CSV ledger import and export.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - composable ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - named jobs that read a data folder and return a result.
* ``streaming`` - incremental and Structured Streaming versions of the
  ingest and valuation jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
