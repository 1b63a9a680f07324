"""Composite jobs and reports: bronze ingest, silver clean-up, gold metrics."""
