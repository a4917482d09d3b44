-- One decoded invoice per topic record.
SELECT * FROM decoded_payloads WHERE route = 'topic'
