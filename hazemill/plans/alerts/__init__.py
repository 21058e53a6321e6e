"""Threshold alerts for measured and forecast pollution."""
