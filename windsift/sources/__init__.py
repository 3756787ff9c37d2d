"""Readers and declared schemas for the source tables of the forecasting and settlement systems."""
