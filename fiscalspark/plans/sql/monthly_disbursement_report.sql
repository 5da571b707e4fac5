-- Plan, payments of the month and to date, and what remains, for the twelve months of each budget year and category.
WITH plan AS (
  SELECT budget_year, category_id, SUM(COALESCE(allocated, 0) + COALESCE(amended, 0)) AS planned FROM budget_request
  WHERE status = 'C' AND request_type IS DISTINCT FROM 2 AND is_dummy IS DISTINCT FROM TRUE GROUP BY ALL),
payment AS (
  SELECT CAST(year(doc_date + INTERVAL 3 MONTH) + 543 AS INTEGER) AS budget_year, category_id,
         month(doc_date + INTERVAL 3 MONTH) AS month_no, SUM(COALESCE(amount, 0)) AS paid
  FROM (SELECT DISTINCT ON (movement_id) * FROM fund_movement WHERE doc_kind = 'PAYMENT')
  WHERE status = '80201' AND doc_date IS NOT NULL GROUP BY ALL),
keys AS (SELECT budget_year, category_id FROM plan UNION SELECT budget_year, category_id FROM payment),
months AS (
  SELECT k.budget_year, k.category_id, CAST(m.n AS INTEGER) AS month_no, COALESCE(p.planned, 0) AS planned, COALESCE(x.paid, 0) AS paid
  FROM keys k CROSS JOIN range(1, 13) m(n)
  LEFT JOIN plan p ON p.budget_year IS NOT DISTINCT FROM k.budget_year AND p.category_id IS NOT DISTINCT FROM k.category_id
  LEFT JOIN payment x ON x.budget_year = k.budget_year AND x.category_id IS NOT DISTINCT FROM k.category_id AND x.month_no = m.n)
SELECT *, planned - paid_to_date AS remaining
FROM (SELECT *, SUM(paid) OVER (PARTITION BY budget_year, category_id ORDER BY month_no) AS paid_to_date FROM months)
