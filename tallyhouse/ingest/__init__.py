"""Ingestion of delivered files into RAW batches and typed staging tables, with data quality reports."""
