"""Training, tuning and a common model format for the seven classifier families."""
