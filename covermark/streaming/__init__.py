"""Streaming versions of the premium and reserve jobs."""
