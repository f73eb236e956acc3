"""starloom: a PySpark-native builder for dimensional warehouses.

The library turns raw catalogue-service feeds (products, users, carts and
category lists, each polled as a snapshot every few hours) into typed staging
tables, and maintains a warehouse from them: an insert-only category
dimension, a type 1 product dimension, a type 2 customer dimension, a cart
header fact and a cart item fact, with stable surrogate keys and integrity
checks.

Every operator is a set-based DataFrame function. The warehouse operators take
the previous state plus staged rows that may span many snapshots, and apply the
snapshots in time order in one plan, so a full history replay, a single
12-hourly run and a streaming micro-batch all share the same code.

Layout:

- ``sources``: reading feeds with explicit nested schemas and JSON bodies.
- ``functions``: column expressions (key normalization, fingerprints, time parsing).
- ``operators``: generic DataFrame operators (flattening, keys, SCD, facts, checks, sketches).
- ``plans``: the jobs and reports, each a function of ``(spark, feed_dir)``.
- ``streaming``: Structured Streaming forms of the refresh and the feed monitors.
"""

__version__ = "0.1.0"
