"""Structured Streaming jobs: file ingestion, continuous staging and running reports."""
