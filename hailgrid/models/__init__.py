"""Models that train on trip history and score live records."""
