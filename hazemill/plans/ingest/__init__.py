"""Ingestion of raw files and device messages into clean, up-to-date tables."""
