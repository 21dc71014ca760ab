"""starforge: turn raw spreadsheet extracts into clean, normalised, verified tables on Spark.

The library stages exported sheets as text, converts them to real types, deduplicates
entities, extracts dimensions with repeatable surrogate keys, builds fact tables through
null-safe lookups, enforces constraints and reconciles the result against its source.
Every step is a DataFrame transformation, so Catalyst and adaptive execution plan it.
"""

__version__ = "0.1.0"
