"""Writers for the landing zone, curated Parquet, catalogs and warehouses."""
