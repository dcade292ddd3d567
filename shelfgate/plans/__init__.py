"""End-to-end pipelines that turn the exports into published reports."""
