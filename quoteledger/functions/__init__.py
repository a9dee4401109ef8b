"""Column-level functions: enrichment, normalization and typing for the history."""
