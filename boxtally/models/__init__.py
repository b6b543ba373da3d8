"""Ratings, forecasts and playing styles, fitted to the game logs."""
