"""Structured Streaming jobs. Each reads streaming DataFrames, writes its result to a store, and resumes on restart."""
