"""Used-car auction jobs: cleaning, profiling and one bad-buy decision tree per state."""
