"""Sinks: day-partitioned tables, routed destinations, keyed snapshots, ledgers."""
