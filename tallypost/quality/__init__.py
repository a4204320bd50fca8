"""Data quality checks. Each returns its violations, so an empty result means the check passed."""
