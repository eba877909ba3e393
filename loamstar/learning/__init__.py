"""Machine learning models trained on the application tables."""
