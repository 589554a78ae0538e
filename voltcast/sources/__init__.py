"""Sources: table readers with explicit schemas, reading ingest, requests, templates."""
