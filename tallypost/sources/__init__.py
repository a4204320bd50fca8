"""Data sources and storage: named inputs, landing zone files and persisted tables."""
