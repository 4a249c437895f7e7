"""Abalone jobs: least-squares regression on the full table, per group and per replicate."""
