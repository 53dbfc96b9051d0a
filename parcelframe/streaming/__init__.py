"""Structured Streaming jobs: continuous ingest, summary maintenance, crawl health."""
