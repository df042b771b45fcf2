"""Change tracking across batches: change feeds, incremental merges and slowly changing dimensions."""
