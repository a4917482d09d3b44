SELECT invoicenumber AS InvoiceNumber, deliveryaddress.addressline AS AddressLine,
       deliveryaddress.city AS City, deliveryaddress.state AS State, deliveryaddress.pincode AS PinCode,
       deliveryaddress.contactnumber AS ContactNumber
FROM invoices
