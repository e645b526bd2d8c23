"""Text corpus preparation for LLM training: filtering, deduplication, mixing, tokenization and packing.

Document DataFrames have an integer `doc_id` column and a `text` column. Each operator selects only the columns it
needs, so extra columns never cause name collisions. Null text is treated as an empty string, and empty input produces
empty output.
"""
