"""Fuel economy jobs for car variants, with one ridge regression per body style."""
