WITH {{saved_scores}}
SELECT tp_code, t_start + to_seconds(CAST(trunc(changepoints[i] * t_span_seconds) AS BIGINT)) AS ds, delta[i] AS delta
FROM (SELECT *, unnest(range(1, len(changepoints) + 1)) AS i FROM models)
WHERE abs(delta[i]) >= 0.01
