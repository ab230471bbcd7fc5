"""Data sources and sinks: schemas, CSV, stored tables, the run log and saved models."""
