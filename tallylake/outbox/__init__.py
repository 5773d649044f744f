"""Transactional outbox: event publishing, table maintenance and delivery audits."""
