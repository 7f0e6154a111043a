"""Models that predict the days on which each customer will order."""
