"""A marketplace data warehouse on Spark that loads CSV deliveries into RAW, STG, CORE and marts."""

__version__ = "0.1.0"
