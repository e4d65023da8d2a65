"""Structured Streaming jobs: continuous process import and a continuously updated metadata index."""
