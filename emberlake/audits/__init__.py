"""Data quality audits of the feed, its load runs and the store. All audits operate on raw values."""
