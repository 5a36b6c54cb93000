"""Table readers and the resolution of test-environment lookups."""
