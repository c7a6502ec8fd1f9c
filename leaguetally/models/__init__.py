"""Estimates and fitted models of entrants, questions and outcomes."""
