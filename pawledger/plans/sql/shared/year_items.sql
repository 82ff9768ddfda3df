-- The financial year's items, those of cancelled invoices included.
SELECT * FROM tagged_items WHERE day BETWEEN '2025-04-01' AND '2026-03-31'
