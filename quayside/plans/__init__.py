"""The batch jobs: ingest, curate, validate, publish, load and refresh."""
