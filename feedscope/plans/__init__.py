"""Multi-step batch jobs that write files: ingest, exports, reports, incremental upserts."""
