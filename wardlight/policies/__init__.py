"""Event alerting: sensitivity and zone tagging, stored policies, throttling and delivery."""
