"""shoplens: recommendations and basket analytics over shop tracking events, on Spark.

The package turns raw tracking log lines and event CSV loads into the distinct
(user, product) view interactions, and computes from them implicit-feedback ALS
recommendations, co-occurrence similar products, frequent itemsets and
association rules.  Every step is a DataFrame-to-DataFrame function so Catalyst
plans the whole job; see README.md for the module map.
"""

from shoplens.config import Settings

__all__ = ["Settings"]
