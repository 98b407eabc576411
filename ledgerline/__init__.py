"""ledgerline: Spark jobs for a retail bank's source data.

The package reconciles copies of a table held in different sources, loads CSV
snapshots of static entities against typed contracts, turns an at-least-once
transaction topic into a duplicate-free table with dead letters, and builds
staging, dimension, fact and mart tables with lookups by key.

Every job is a ``DataFrame -> DataFrame`` function or a small composition of
them; reading and writing happen at the edges (``sources`` and ``sinks``).
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
