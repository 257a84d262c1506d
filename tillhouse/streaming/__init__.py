"""Streaming jobs: payments placed as they arrive, with orphans held until their booking arrives."""
