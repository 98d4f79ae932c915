"""meterflow: a Spark-native library for taxi meter records.

It loads trip records from Parquet, CSV or a landed text feed, validates and
cleans them, derives time, distance, speed and price features, stores them as
date-partitioned Parquet, reports on revenue, demand and traffic, segments trips
with k-means and predicts fares with a random forest.

Every operator is a function from DataFrame to DataFrame built from Spark SQL
expressions, so Catalyst keeps filters at the scan, prunes columns and plans
joins and aggregations; importing the package starts no session.
"""

__version__ = "0.1.0"
