"""The CORE layer: dimensions and facts, fully rebuilt from the latest staged batches."""
