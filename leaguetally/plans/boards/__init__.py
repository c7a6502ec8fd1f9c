"""Scores, standings and the leaderboards derived from them."""
