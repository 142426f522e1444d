"""seriesworks: keyed economic time series on Spark.

Clean and upsert landed observations, derive period-over-period changes,
rolling means, z-scores and percentile ranks for any number of series at
once, align mixed frequencies into panels, and produce snapshots,
correlations and rule-based reports. Every operator is a DataFrame-in,
DataFrame-out function built from Spark's own expressions.
"""

__version__ = "0.1.0"
