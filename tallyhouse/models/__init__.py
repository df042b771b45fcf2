"""Predictive models built on the staged tables and evaluated on held-out data."""
