"""Structured Streaming jobs.

Messages can be days late and files can land in any order, yet no row may be lost or counted twice.
A watermark would drop late rows, and without one the state store is unbounded. These jobs therefore
keep state in versioned tables, where a batch reads only the affected hours and upserts changed keys.
``closed_hours`` uses a watermark instead, for output that must never be revised.
"""
