"""Seasonal baselines, plus evaluation and publishing of served forecasts."""
