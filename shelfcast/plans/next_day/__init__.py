"""Models that predict whether a customer will order on a given day."""
