"""REST ingestion: fetch a manifest's endpoints and write the JSON responses to the landing zone."""
