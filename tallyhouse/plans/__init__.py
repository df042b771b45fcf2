"""Pipelines that orchestrate multi-step warehouse operations."""
