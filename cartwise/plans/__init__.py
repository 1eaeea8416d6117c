"""Jobs: operators chained into the runs and outputs of a scoring day."""
