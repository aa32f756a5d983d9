"""Structured Streaming jobs: flight deliveries cleaned, enriched and aggregated as they arrive."""
