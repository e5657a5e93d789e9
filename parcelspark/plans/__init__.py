"""Multi-step plans: feed import into staging and the incremental sync of the stored tables."""
