"""Data sources and storage for incident records."""
