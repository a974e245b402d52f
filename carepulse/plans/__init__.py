"""Multi-step plans: the whole build, incremental refresh and landed-extract conversion."""
