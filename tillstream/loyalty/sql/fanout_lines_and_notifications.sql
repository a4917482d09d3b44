SELECT 'lines' AS sink, * EXCLUDE (origin) FROM payload_lines WHERE origin.route = 'topic'
UNION ALL BY NAME
SELECT 'notifications' AS sink, InvoiceNumber, InvoiceNumber AS "key", full_form AS "value",
       CustomerCardNo, TotalAmount, EarnedLoyaltyPoints
FROM notification_texts
WHERE route = 'topic'
