"""Models that impute missing catalog values and guide data collection. Model size is bounded at any data volume."""
