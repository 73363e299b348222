"""Writers for date partitions, catalog tables, versioned tables and relational databases."""
