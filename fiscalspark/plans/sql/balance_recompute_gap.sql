-- Balance recomputed as received - transferred - reserved, and the gap to the stored balance.
SELECT id AS lot_id,
       CAST(COALESCE(received, 0) - COALESCE(transferred, 0) - COALESCE(reserved, 0) AS DECIMAL(18,2)) AS expected,
       balance AS stored,
       CAST(balance - (COALESCE(received, 0) - COALESCE(transferred, 0) - COALESCE(reserved, 0)) AS DECIMAL(18,2)) AS gap
FROM fund_lot
