"""Fare, duration, tip and demand models trained on the trusted trips."""
