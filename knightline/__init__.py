"""knightline: a Spark engine for chess game archives in PGN.

It reads raw PGN records, curates them into one typed game table stored as
Parquet partitioned by year and month, answers lookups and analytics on that
table, and exports games back as PGN or JSON documents.
"""

__version__ = "0.1.0"
