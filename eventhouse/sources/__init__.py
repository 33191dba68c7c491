"""Readers: raw rows and their batch dates, day-file selection, TSV, JSON lookups, JDBC."""
