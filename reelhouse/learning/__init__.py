"""Models that predict missing catalogue values, each evaluated on a holdout set."""
