"""Buyer analysis jobs over ``buyer_profiles``: cleaning, bins, models, clusters."""
