"""Output storage: tables, published datasets, the feature store and the run log."""
