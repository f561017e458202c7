"""Readers and writers at the edges of the jobs: warehouse tables, delivery folders, collections, topics."""
