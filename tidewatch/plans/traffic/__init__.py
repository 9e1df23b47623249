"""Web server access log analytics: top URLs, traffic spikes, request floods, late data and navigation paths."""
