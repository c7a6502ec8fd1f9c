"""Individual steps of the weekly run, for tracing lineage from an input cell to a score or output file."""
