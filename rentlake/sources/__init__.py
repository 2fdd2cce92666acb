"""Data sources and sinks: zones, their tables, raw files and a relational database."""
