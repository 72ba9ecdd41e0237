"""lodgewise: a Spark-native warehouse for short-term rental listings.

The package turns raw listing files, a place gazetteer, country lookups and
stored ranking pages into a silver master table and a gold star schema, and
runs price reports over it.  Every job is a function from DataFrames to
DataFrames; reading and writing happen at the edges (``sources``), the
multi-step flows live in ``plans`` and the incremental jobs in ``streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
