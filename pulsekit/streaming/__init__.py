"""Structured Streaming jobs: continuous slot metrics and alerts."""
