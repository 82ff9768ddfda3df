WITH owed AS (
    SELECT client_id, DATE '2026-04-30' - day AS age, invoice_amount - (
        SELECT coalesce(sum(payment_amount), 0) FROM payments
        WHERE payments.invoice_id = active_invoices.invoice_id AND NOT returned AND (payment_date >= '2026-05-01') IS NOT TRUE
    ) AS due
    FROM active_invoices
)
SELECT client_id, count(*) AS open_invoices, sum(due) AS balance,
    coalesce(sum(due) FILTER (age <= 30), 0) AS due_0_30,
    coalesce(sum(due) FILTER (age BETWEEN 31 AND 60), 0) AS due_31_60,
    coalesce(sum(due) FILTER (age BETWEEN 61 AND 90), 0) AS due_61_90,
    coalesce(sum(due) FILTER (age > 90), 0) AS due_over_90,
    CAST(max(age) AS INTEGER) AS oldest_days
FROM owed WHERE age >= 0 AND due > 0 GROUP BY client_id
