"""Structured Streaming jobs: line numbering, keyword and word counts, discounts, stream joins."""
