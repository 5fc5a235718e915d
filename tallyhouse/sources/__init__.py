"""Readers for raw tables and idempotent writers for job output."""
