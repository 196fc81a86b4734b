"""Warehouse dimension maintenance and client identity resolution."""
