"""Planning and prediction models, each trained on weighted aggregates of the typed records."""
