"""Structured Streaming jobs over the pin, geo and user streams.

Each job takes streams of records (see `sources.streams.read_records`) and a `StreamJob` that configures
its output location, and returns its running queries. All jobs can be stopped and restarted.
"""
