"""Data sources and sinks: input tables, output stores, message topics and log replay."""
