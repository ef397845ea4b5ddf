"""Forecasting and machine learning models built on cleaned readings. All results are reproducible."""
