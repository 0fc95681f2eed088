"""Data sinks: catalog tables, the run log, derived tables and replicas."""
