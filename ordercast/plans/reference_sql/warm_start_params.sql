WITH d AS (SELECT DISTINCT ON (model_id) * FROM saved_models ORDER BY model_id),
u AS (SELECT * FROM d WHERE len(beta) = len(feature_names)),
s AS (SELECT tp_code, fitted_at, count(*) AS n_draws, avg(k) AS k, avg(m) AS m, avg(sigma_obs) AS sigma_obs
      FROM u GROUP BY 1, 2),
dp AS (SELECT tp_code, fitted_at, i, avg(delta[i]) AS v
       FROM (SELECT tp_code, fitted_at, delta, unnest(range(1, len(delta) + 1)) AS i FROM u) GROUP BY 1, 2, 3),
bp AS (SELECT tp_code, fitted_at, i, avg(beta[i]) AS v
       FROM (SELECT tp_code, fitted_at, beta, unnest(range(1, len(beta) + 1)) AS i FROM u) GROUP BY 1, 2, 3),
dl AS (SELECT tp_code, fitted_at, list(v ORDER BY i) AS delta FROM dp GROUP BY 1, 2),
bl AS (SELECT tp_code, fitted_at, list(v ORDER BY i) AS beta FROM bp GROUP BY 1, 2)
SELECT s.tp_code, s.fitted_at, s.n_draws, s.k, s.m, s.sigma_obs,
       coalesce(dl.delta, []::DOUBLE[]) AS delta, coalesce(bl.beta, []::DOUBLE[]) AS beta
FROM s LEFT JOIN dl ON dl.tp_code = s.tp_code AND dl.fitted_at = s.fitted_at
       LEFT JOIN bl ON bl.tp_code = s.tp_code AND bl.fitted_at = s.fitted_at
