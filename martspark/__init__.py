"""martspark: marketplace analytics on Spark.

Raw marketplace text (orders, buyers, lines, payments, reviews, products,
sellers, zip points and category names) is loaded with lineage, typed and
trimmed into a staging layer, shaped into a star schema of three dimensions
and two facts, and served as BI views and KPIs.  Profiling, constraint
checks and cross-layer reconciliation run on the same DataFrames.

Every transformation is a ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans, prunes and pushes down across
the whole chain and no row enters a Python worker on the main path.
"""

__version__ = "0.1.0"
