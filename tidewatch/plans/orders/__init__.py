"""Order payment timeout detection and related reports."""
