"""tripwise: bike-share trip analytics on Spark.

Loads monthly trip CSV files into a partitioned raw table, deduplicates and
validates trips, derives keys, time features, distance and speed, keeps a
trip fact table current by upsert, and computes route, station and calendar
measures plus data-quality checks. Everything is expressed with built-in
DataFrame operations so Catalyst can plan it for any cluster size.
"""

__all__ = ["schemas"]
