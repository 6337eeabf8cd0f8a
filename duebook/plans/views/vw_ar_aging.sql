SELECT * EXCEPT (status) FROM {namespace}.vw_invoice_detail WHERE balance > 0
