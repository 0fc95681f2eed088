"""Restartable streams. Each processes the available data, stops, and resumes from its checkpoint on the next run.

Rows can arrive weeks late and must not be dropped, so no stream uses a watermark. Per-record state is kept in
warehouse tables instead of an unbounded state store, and every write is tied to its batch ID.
"""
