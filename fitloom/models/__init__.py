"""Model fitting and scoring. Fit functions accept `by` to fit one model per group and return models as a DataFrame."""
