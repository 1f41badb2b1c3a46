WITH {{saved_scores}}
SELECT tp_code, ds, yhat, yhat - w AS yhat_lower, yhat + w AS yhat_upper FROM scores
