SELECT InvoiceNumber AS "key", full_form AS "value" FROM notification_texts WHERE route = 'archive'
