"""Wallet credit scoring for lending-protocol transactions, built on Spark.

The package turns raw lending transactions into per-wallet behavioural
features, scores every wallet with a transparent weighted scorecard from
0 to 1000, and summarises the scores as tables.  Every step is a lazy
DataFrame transformation, so the same code runs on a laptop and on a
cluster.

Layout:

* ``functions`` - column expressions (lenient numbers, times, JSON ids).
* ``sources``   - declared schemas and readers for the tables and the feed.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - whole jobs and the named queries over a table folder.
* ``streaming`` - Structured Streaming jobs over the transaction feed.
"""

__version__ = "0.1.0"
