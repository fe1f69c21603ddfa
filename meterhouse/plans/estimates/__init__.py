"""Low-cost approximations from sketches and samples, with known error bounds."""
