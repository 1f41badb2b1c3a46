SELECT model_id, tp_code, fitted_at, draw, t_start, t_span_seconds, y_scale, k, m, sigma_obs,
       changepoints, delta, beta, feature_names, seasons
FROM saved_models
