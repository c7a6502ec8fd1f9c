"""Ingestion of forms, answer keys and published results into typed, long-format tables."""
