"""Readers and writers for recorder tables, feeds, snapshots and stores."""
