"""Readers and writers: stored history, landed quotes, news, store, summaries."""
