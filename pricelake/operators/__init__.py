"""DataFrame -> DataFrame operators, grouped by layer: silver, history, gold, analytics,
reports, quality, discovery and the run log."""
