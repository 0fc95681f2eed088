"""Planned revenue, the accounting calendar, and the account dimension with its manual adjustments."""
