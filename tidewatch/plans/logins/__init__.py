"""Failed-login analytics: account alerts, IP-level attack detection, lockouts, and current account state."""
