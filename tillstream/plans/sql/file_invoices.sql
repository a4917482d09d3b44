-- One decoded invoice per landed line that isn't blank.
SELECT * FROM decoded_payloads WHERE route = 'files' AND regexp_matches(payload, '[^ \t\r\n]')
