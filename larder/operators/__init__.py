"""DataFrame -> DataFrame operators: ingest checks and routes, KPIs, series,
models, catalogs and prompt answering."""
