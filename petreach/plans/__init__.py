"""Composite jobs: the daily audience pipeline and the reports built on it."""
