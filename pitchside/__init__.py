"""pitchside: load daily CSV deliveries of football-club statistics with Spark.

Every step is a DataFrame operation: listing the store, landing files into a
raw zone, parsing CSV records, mapping headers to the canonical columns,
converting values to the warehouse types, setting bad rows aside, appending
to the warehouse table, and the audits and reports built on those tables.
"""

__all__ = ["schema"]
