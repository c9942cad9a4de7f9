"""DataFrame operators: composites, ingest, monthly tables, summaries,
statistics, heat-island index, raster geometry, pixels, quality and KPIs."""
