SELECT * EXCLUDE (status) FROM {{ledger/invoice_detail}} WHERE balance > 0
