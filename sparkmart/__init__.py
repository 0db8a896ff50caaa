"""sparkmart: turn landed retail order files into analysis-ready tables on Spark.

The package reads landed sale rows (CSV files, CSV text or Parquet), sets invalid rows
aside with a reason, cleans and enriches the rest, keeps them as a Parquet lake
partitioned by year and month that can be reloaded by date without duplicates, and
builds regional, product and customer-cohort marts with data-quality checks.

Everything is expressed with DataFrames, Spark SQL and Structured Streaming so that
Catalyst plans the work and it scales out with the cluster.
"""

__version__ = "0.1.0"
