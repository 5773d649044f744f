"""Event ingestion: the three routes, the archive they write to and the warehouse loaded from it."""
