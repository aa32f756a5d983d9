"""flightline: Spark-native flight operations analytics.

Loads raw flight, airport and airline tables, types and cleans them, joins them
into one enriched flight table and answers operational questions about delays,
cancellations, routes, aircraft rotations and the flight network.  Every step is
a DataFrame transformation built from Spark's own expressions, so the same code
runs on a laptop session or on a large cluster.
"""

__version__ = "0.1.0"
