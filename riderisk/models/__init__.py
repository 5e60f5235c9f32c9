"""Models fitted to the station index: insurance tiers, a classifier and a crash count model."""
