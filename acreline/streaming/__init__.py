"""Structured Streaming jobs that keep tables up to date as files, records, facts and log rows arrive."""
