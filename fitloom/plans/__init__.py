"""Utilities for controlling when and how often Spark evaluates a DataFrame."""
