"""Data sources: export folders, paginated APIs, per-key lookups, relational databases and CSV drop folders."""
