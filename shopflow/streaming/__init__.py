"""Incremental (file-stream) versions of the silver jobs and the triggered refresh."""
