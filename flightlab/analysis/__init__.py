"""Exploratory reports. Each takes a DataFrame of flights, from any source, and returns a table."""
