SELECT grouping(customertype, paymentmethod, deliverytype)::INTEGER AS rolled_up, customertype AS CustomerType,
       paymentmethod AS PaymentMethod, deliverytype AS DeliveryType, count(*) AS invoice_count,
       sum(totalamount) AS revenue, avg(totalamount) AS mean_amount
FROM invoices
GROUP BY CUBE (customertype, paymentmethod, deliverytype)
HAVING count(*) > 0
