"""gastoflow: travel-expense analytics on Spark.

Turns locale-formatted public travel-expense exports (trips, payments, air
tickets and trip legs) into a text-only Raw layer, a typed and validated Silver
layer, a Gold aggregate and a set of ranked reports.  Every job is a Spark
DataFrame plan; generic pieces (collation-aware grouping, integrity checks,
top-k, graph and sketch operators) live in ``gastoflow.operators`` and compose
with ``DataFrame.transform``.
"""

__version__ = "0.1.0"
