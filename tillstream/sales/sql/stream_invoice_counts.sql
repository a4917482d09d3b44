SELECT StoreID, PaymentMethod, count(*) AS "count" FROM topic_invoices GROUP BY ALL
