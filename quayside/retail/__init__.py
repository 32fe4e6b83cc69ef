"""The retail data model: source feeds, star schema and standard data quality rules."""
