"""Query plans: pure DataFrame-to-DataFrame functions over the cricket tables."""
