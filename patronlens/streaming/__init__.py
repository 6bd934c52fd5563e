"""Structured Streaming jobs.

Each module provides ``start``, which takes input streams, an output warehouse and a checkpoint location, and a
function that reads the job's current result from that warehouse. State is kept in streaming aggregations, which
pre-aggregate hot keys before the shuffle. No job uses a watermark, because late rows must not be dropped.
"""
