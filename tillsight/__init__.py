"""Warehouse, reports and models for an online marketplace, built on Spark."""

__version__ = "0.1.0"
