"""Readers for the league tables, form exports, key workbooks and published results."""
