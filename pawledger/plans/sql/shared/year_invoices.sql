-- The financial year's uncancelled invoices.
SELECT * FROM active_invoices WHERE day BETWEEN '2025-04-01' AND '2026-03-31'
