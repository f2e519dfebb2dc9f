"""Readers that turn stored inputs into typed DataFrames."""
