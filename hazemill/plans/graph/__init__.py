"""Spatial station graph and features propagated along its edges."""
