"""Structured Streaming jobs: staging, stock balances, status counts and alerts on arriving files."""
