"""Data quality checks that catch errors in manually maintained keys, entries and files before they affect scores."""
