"""Spark ML models whose feature transform is saved inside the model."""
