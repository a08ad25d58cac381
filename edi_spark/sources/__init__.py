"""Readers of the stored tables and landed responses, batch and stream."""
