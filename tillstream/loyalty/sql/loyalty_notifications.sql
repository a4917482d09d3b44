SELECT InvoiceNumber AS "key", short_form AS "value", CustomerCardNo, TotalAmount, EarnedLoyaltyPoints
FROM notification_texts
WHERE route = 'topic'
