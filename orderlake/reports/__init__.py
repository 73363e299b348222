"""Read-only reports on deliveries, rejects, duplicates, stores, prices and customers."""
