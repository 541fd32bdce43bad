"""Estimates and fitted models: sketches, sampling, forecasting, clustering and association rules."""
