WITH RECURSIVE mentions AS (
    SELECT DISTINCT customercardno AS card, nullif(deliveryaddress.contactnumber, '') AS contact
    FROM invoices
    WHERE customercardno NOT IN ('', '0000000000')
), links AS (
    SELECT DISTINCT one.card, other.card AS neighbour
    FROM mentions AS one JOIN mentions AS other USING (contact)
), reach (card, relative) AS (
    SELECT card, card FROM mentions
    UNION
    SELECT reach.card, neighbour FROM reach JOIN links ON links.card = reach.relative
)
SELECT card AS CustomerCardNo, min(relative) AS household_id, count(*) AS household_size
FROM reach
GROUP BY card
