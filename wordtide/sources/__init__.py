"""Input sources: topics, folders, stored tables and streaming replay of those tables."""
