"""Revenue, trend, timeline and zone flow analytics for trusted trips."""
