"""Cleaning, warehousing and 30-day readmission analysis of hospital visit extracts on Spark."""

__version__ = "0.1.0"
