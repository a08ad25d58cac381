"""Learned models over the order-response history."""
