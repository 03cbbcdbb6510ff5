"""Batch jobs that write output: publishing, backfills and configured top-words runs."""
