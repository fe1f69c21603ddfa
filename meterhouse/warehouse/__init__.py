"""Storage and loading for the raw, trusted and refined layers."""
