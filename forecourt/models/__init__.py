"""Mergeable sketches and models for imputation and forecasting."""
