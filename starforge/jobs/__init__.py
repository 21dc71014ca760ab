"""Runnable jobs: each takes a Spark session and the folder holding the staged tables,
reads what it needs, writes what it must, and returns its result as a DataFrame.
"""
