"""Shopper behavior analytics: traffic totals, reach, sessions, conversion funnels and ML models."""
