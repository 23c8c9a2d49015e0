"""Clean raw records and merge them by key into the six staging tables."""
