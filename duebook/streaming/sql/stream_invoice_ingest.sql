FROM {{ingest/current_invoices}}
