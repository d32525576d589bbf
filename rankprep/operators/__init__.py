"""DataFrame -> DataFrame steps of the ranking-data jobs."""
