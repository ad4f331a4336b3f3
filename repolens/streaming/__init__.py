"""Structured Streaming jobs: continuous ingestion of delivered files and
continuous cleaning of the raw listing, each restartable from its checkpoint."""
