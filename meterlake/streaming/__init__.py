"""Structured Streaming jobs that update lakehouse tables with exactly-once semantics across restarts.

Each job takes streaming DataFrames and returns a started query. By default the query processes all
available data and stops; with a trigger `interval` such as '5 minutes' it keeps running. Unless a static
meters or customers DataFrame is provided, each micro-batch reads the current lakehouse table.
"""
