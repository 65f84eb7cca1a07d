"""Data sources and sinks: input files, stored tables and the shared scratch directory."""
