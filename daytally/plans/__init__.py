"""Whole jobs and reports over a folder of tables."""
