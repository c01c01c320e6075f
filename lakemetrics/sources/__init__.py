"""Readers, writers, the ingest control log and scratch workspaces."""
