SELECT * EXCLUDE (page_id, fetched_at) FROM {{ingest/current_invoices}}
