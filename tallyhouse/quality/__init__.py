"""Data quality checks to run on the staging tables before building downstream tables."""
