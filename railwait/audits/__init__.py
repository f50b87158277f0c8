"""Read-only audits of the feeds, topic, bronze layer, storage and data quality."""
