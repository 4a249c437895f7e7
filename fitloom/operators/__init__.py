"""DataFrame operators. All tolerate skewed keys and treat null as a regular grouping key."""
