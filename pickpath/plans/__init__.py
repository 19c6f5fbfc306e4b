"""End-to-end plans: report cleaning, worklists, postings and their reports."""
