WITH {{evaluation}}
SELECT tp_code, ds, y, yhat, yhat_upper, yhat_lower FROM evaluation
ORDER BY ds DESC, tp_code LIMIT 1000
