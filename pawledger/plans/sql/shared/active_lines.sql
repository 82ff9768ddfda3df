-- Invoice lines known not to be cancelled.
SELECT * FROM invoice_lines WHERE upper(cancelled) = 'FALSE'
