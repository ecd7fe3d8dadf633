"""DataFrame -> DataFrame operators: cleaning, datasets, matching, metrics, tagging."""
