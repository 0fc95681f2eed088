"""Monitoring reports for load runs and source data quality."""
