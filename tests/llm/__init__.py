"""Tests for the LLM training-data operators. All texts, chats and pages are synthetic."""
