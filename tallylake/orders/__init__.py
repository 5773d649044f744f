"""Order ingestion from the operational table into the lake, and downstream analytics."""
