"""Structured Streaming versions of ingest, labelling and the running reports."""
