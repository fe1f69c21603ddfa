"""Structured Streaming jobs that keep the warehouse layers and reports up to date.

Each job checkpoints under the warehouse location, so rerunning it with the same location resumes it.
No job sets a watermark: trips can arrive months late, and a single record dated 2087 would advance the
watermark and drop all valid records. Where possible, state is instead bounded by the number of time buckets.
"""
