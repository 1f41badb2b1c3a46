WITH {{evaluation}}
SELECT tp_code, ds, y, yhat FROM evaluation
QUALIFY row_number() OVER (PARTITION BY tp_code ORDER BY ds DESC) <= 24
