"""Post ingestion: extraction, landing, loading and landing zone maintenance."""
