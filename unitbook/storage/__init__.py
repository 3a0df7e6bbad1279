"""Output storage: published folders, CSV exports, dated snapshots and upserted tables."""
