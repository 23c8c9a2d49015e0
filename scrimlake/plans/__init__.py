"""Multi-step jobs: daily loads, exports and the dashboard refresh."""
