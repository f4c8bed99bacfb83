"""hearth: device-log analytics for fleets of connected homes, on Spark.

The library turns recorder state rows and whole-home JSON snapshots into
point-in-time training tables, trains and evaluates MLlib classifiers that
predict each light or switch from the devices around it, and drives those
devices from the live state feed with Structured Streaming, under learned
veto rules, flap limits and manual-override blocks.

Every operator is a function from DataFrames to a DataFrame. Functions that
take a ``data_dir`` read the named Parquet tables from that folder.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
