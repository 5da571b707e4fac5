WITH parts AS (
  SELECT budget_year, category_id, 1 AS part, coalesce(allocated, 0) + coalesce(amended, 0) AS a, 0 AS b, 0 AS c, 0 AS d
  FROM budget_request WHERE status = 'C' AND request_type IS DISTINCT FROM 2 AND is_dummy IS DISTINCT FROM true
  UNION ALL
  SELECT budget_year, category_id, 2, received, transferred, reserved, balance
  FROM fund_lot WHERE lot_type IS NULL OR lot_type NOT IN ('T', 'R')
  UNION ALL
  SELECT budget_year, category_id, 3, amount, 0, 0, 0
  FROM (SELECT DISTINCT * FROM fund_movement) m WHERE doc_kind = 'PAYMENT' AND status = '80201'
)
SELECT p.budget_year, p.category_id, nullif(any_value(k.name), '') AS category_name,
  CAST(coalesce(sum(a) FILTER (part = 1), 0) AS DECIMAL(28, 2)) AS planned,
  CAST(coalesce(sum(a) FILTER (part = 2), 0) AS DECIMAL(28, 2)) AS received,
  CAST(coalesce(sum(b) FILTER (part = 2), 0) AS DECIMAL(28, 2)) AS transferred,
  CAST(coalesce(sum(c) FILTER (part = 2), 0) AS DECIMAL(28, 2)) AS reserved,
  CAST(coalesce(sum(d) FILTER (part = 2), 0) AS DECIMAL(28, 2)) AS balance,
  CAST(coalesce(sum(a) FILTER (part = 3), 0) AS DECIMAL(28, 2)) AS paid
FROM parts p LEFT JOIN category k ON k.id = p.category_id
GROUP BY p.budget_year, p.category_id
