-- Both JSON forms of the notification for every invoice of the topic and of the archive.
-- Like Spark, this writes numbers from ten million on with an exponent.
WITH earning AS (
    SELECT route, InvoiceNumber, CustomerCardNo, TotalAmount FROM topic_invoices
    UNION ALL
    SELECT 'archive', invoicenumber, customercardno, totalamount FROM invoices
), spelled AS (
    SELECT *, TotalAmount * 0.2 AS EarnedLoyaltyPoints, [
        CASE WHEN isnan(amount) THEN '"NaN"'
             WHEN isinf(amount) THEN '"' || replace(amount::VARCHAR, 'inf', 'Infinity') || '"'
             WHEN abs(amount) < 1e7 THEN amount::VARCHAR
             ELSE regexp_replace(replace(amount::VARCHAR, '.', ''), '^(-?\d)(\d+?)0*$', '\1.\2')
                  || 'E' || (strpos(abs(amount)::VARCHAR, '.') - 2) END
        FOR amount IN [TotalAmount, TotalAmount * 0.2]
    ] AS numbers
    FROM earning
), members AS (
    SELECT *, [
        '"InvoiceNumber":' || to_json(InvoiceNumber), '"CustomerCardNo":' || to_json(CustomerCardNo),
        '"TotalAmount":' || numbers[1], '"EarnedLoyaltyPoints":' || numbers[2]
    ] AS parts
    FROM spelled
)
SELECT * EXCLUDE (numbers, parts),
       concat('{', array_to_string(parts[2:], ','), '}') AS short_form,
       concat('{', array_to_string(parts, ','), '}') AS full_form
FROM members
