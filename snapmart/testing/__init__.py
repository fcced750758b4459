"""Helpers for comparing DataFrames with reference query results."""
