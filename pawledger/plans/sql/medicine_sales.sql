SELECT plan_item_name, sum(quantity) AS units, sum(total) AS revenue
FROM active_lines
WHERE lower(plan_category_name) IN ('prescription', 'prescription 12%', 'prescription 18%', 'pharmacy')
GROUP BY ALL
