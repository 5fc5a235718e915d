"""Publish the main outputs of several workloads to a database shared across sessions and tools."""
