SELECT line.InvoiceNumber, line.StoreID, line.ItemCode, ItemPrice, ItemQty, TotalValue,
       storename AS store_name, storeformat AS store_format, category, listprice AS list_price,
       (listprice - ItemPrice) * ItemQty AS discount
FROM payload_lines AS line
LEFT JOIN stores ON stores.storeid = line.StoreID
LEFT JOIN products ON products.itemcode = line.ItemCode
WHERE origin.route = 'topic'
