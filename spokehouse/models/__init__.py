"""Model training and scoring on trip data."""
