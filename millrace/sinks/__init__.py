"""Output formatting and idempotent writes for stores, topics and webhooks."""
