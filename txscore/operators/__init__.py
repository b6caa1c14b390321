"""DataFrame -> DataFrame steps. Batch and stream share the row-level ones."""
