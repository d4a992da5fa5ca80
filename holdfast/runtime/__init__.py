"""Spark runtime utilities for all jobs: session settings, shared scratch storage, size limits and concurrency."""
