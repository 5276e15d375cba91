"""DataFrame-to-DataFrame operators: conforming, contracts, enrichment and reports."""
