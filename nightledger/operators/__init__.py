"""DataFrame-to-DataFrame operators: staging, intervals, occupancy, checks and analytics."""
