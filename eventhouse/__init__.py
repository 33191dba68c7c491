"""A world-events warehouse on Spark.

Raw event exports and their news mentions become enriched staging rows, an insert-only
star schema with stable surrogate keys and a calendar, and reports on regional stability.
"""
