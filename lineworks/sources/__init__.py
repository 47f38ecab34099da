"""Loaders that turn stored lines into typed DataFrames."""
