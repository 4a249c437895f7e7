"""Shared test helpers: single-machine reference models, DataFrame comparison and edge-case inputs."""
