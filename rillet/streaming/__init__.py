"""Continuous consumption: Structured Streaming queries and a ledger-driven
micro-batch consumer for sources read by offset range."""
