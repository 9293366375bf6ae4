"""Structured Streaming jobs: continuous landing of stock entries, a live
daily summary, an upload-request queue and the website-visit topic."""
