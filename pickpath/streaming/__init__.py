"""Structured Streaming jobs: movement landing, receipt ledger, live worklist, streamed postings."""
