"""stockflow: warehouse stock consolidation on Spark.

Daily stock rows from many warehouses are copied in date-range slices into a
Parquet lake partitioned by day and warehouse, summarised per day and item,
checked against the central table's column rules and published to a central
table that can be audited. Every step is a DataFrame function; sessions,
paths and connections belong to the caller.
"""

__version__ = "0.1.0"
