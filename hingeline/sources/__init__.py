"""Data sources and sinks: input tables, synthetic datasets and stored results."""
