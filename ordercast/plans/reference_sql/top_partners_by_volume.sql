WITH {{partner_series}},
totals AS (SELECT tp_code, CAST(sum(y) AS BIGINT) AS docs FROM series GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY docs DESC, tp_code) AS INTEGER) AS rank, tp_code, docs
FROM totals
QUALIFY row_number() OVER (ORDER BY docs DESC, tp_code) <= 20
