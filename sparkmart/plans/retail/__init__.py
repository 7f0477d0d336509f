"""Retail jobs over the order, traffic and advertising exports."""
