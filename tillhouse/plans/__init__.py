"""End-to-end pipelines for a scheduler to run: rebuild, incremental load, study and dashboard."""
