"""Bronze layer: raw events stored as unmodified strings, with an ingestion timestamp."""
