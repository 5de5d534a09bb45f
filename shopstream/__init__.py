"""shopstream: Spark jobs for a shop back end's data.

Stores submit product feeds, moderators post block rules by product name,
shoppers run prefix searches, successful searches land in a per-shopper event
log, and brokers are scraped for metrics. Every job here is a DataFrame
transformation (or a Structured Streaming query built from the same
transformations), so Catalyst plans it and it scales with the cluster.

Subpackages:
    sources    -- readers and writers: tables, HTTP request logs, broker topics,
                  the event log, versioned tables, the relational catalog.
    functions  -- column expressions shared by the operators (strict JSON
                  checks, search-term cutting, LIKE patterns, money rounding).
    operators  -- DataFrame-to-DataFrame operators (moderation, catalog,
                  search, offers, metrics, reports).
    plans      -- end-to-end batch jobs that read tables and compose operators.
    streaming  -- Structured Streaming jobs that reuse the batch operators.
"""

__all__ = ["session"]
