"""Cross-feed monitoring: combined findings and out-of-order event metrics for each feed."""
