"""Whole jobs: read a data folder, run the operators, return or write results."""
