"""Data sources and storage layers."""
