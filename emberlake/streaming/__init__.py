"""Streaming queries that keep tables up to date. Results are independent of arrival order, batching and restarts."""
