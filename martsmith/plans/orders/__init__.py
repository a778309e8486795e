"""Streaming pipeline for food orders: staging, enrichment, Data Vault loading, reports and counters."""
