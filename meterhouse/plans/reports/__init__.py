"""Standard reports and their supporting metrics."""
