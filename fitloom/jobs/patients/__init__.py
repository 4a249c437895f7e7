"""Hospital record jobs: training, registration and scoring for a linear model of infection cost."""
