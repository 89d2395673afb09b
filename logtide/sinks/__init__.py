"""Writers: text folders, topics, raw landing, keyed upsert tables and search-index bulk writes."""
