"""Training-data operators over document and embedding tables: scans, packing, dedup, scoring."""
