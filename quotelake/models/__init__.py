"""Pricing, curve and forecasting models fitted to the current quotes."""
