"""starlens: star-schema analytics for a rental business, written as Spark jobs.

The library loads a rentals fact and four dimensions (dates, movies, customers,
stores), computes revenue, ranking, retention and utilization reports, publishes
customer, store and title views, and audits data quality.  Every query is a lazy
DataFrame built from Spark built-ins, so Catalyst prunes columns, pushes filters
into the Parquet scan and plans the joins and shuffles.

Each public query accepts either a loaded :class:`~starlens.model.Star` or a
``(spark, root)`` pair naming a folder of Parquet tables.
"""

from starlens.model import Star, load_star

__all__ = ["Star", "load_star"]
