"""Data sources and storage: input feeds, stored tables and scratch space."""
