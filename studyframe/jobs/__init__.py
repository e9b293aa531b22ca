"""Restartable jobs that read, transform and publish."""
