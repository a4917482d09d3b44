SELECT InvoiceNumber AS "key", short_form AS "value" FROM notification_texts WHERE route = 'archive'
