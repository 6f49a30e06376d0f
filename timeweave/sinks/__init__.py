"""Versioned upserts, quarantine tables and stage snapshots."""
