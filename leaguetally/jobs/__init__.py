"""Restartable batch jobs that keep their state in a storage folder."""
