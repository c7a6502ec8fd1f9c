"""Test suite for leaguetally."""
