"""regspark: a Spark-native engine for facility registry data.

Registry extracts arrive as windows-1251 comma-separated lines. The package
decodes and validates them, loads them into a regions dimension and a
facilities fact table with surrogate keys and integrity checks, and answers
grouped reports over the stored tables: counts per region with merged labels,
the average facilities per region, the top regions and a joined listing.

Every operator is a function from DataFrames to DataFrames built on Spark's
own DataFrame and SQL primitives; only the load plans write.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
