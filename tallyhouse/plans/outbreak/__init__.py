"""Outbreak reporting: daily rates, rankings, roll-ups and vaccination coverage."""
