"""Column expressions: UTC day arithmetic, strict dates, activity types and run-time guards."""
