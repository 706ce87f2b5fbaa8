"""Batch and streaming Spark jobs for aircraft position reports around an airport."""

from glidepath.settings import Box, Settings

__all__ = ["Box", "Settings"]
