"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file runs over views named after the stored tables
(``edi_txn``, ``txn_stats``, ``partner_ids`` ...).  The test suite runs the
Spark job and the SQL over the same tables and compares the results.  Common
building blocks are written once here and spliced in with ``{{name}}``.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

# Distinct '940' documents per trimmed sender and hour.
SENDER_HOURS = """
sender_hours AS (
  SELECT trim(sender) AS sender, date_trunc('hour', source_insert_date) AS ds,
         count(DISTINCT txn_id) AS orders
  FROM edi_txn
  WHERE trim(doc_code) = '940' AND source_insert_date IS NOT NULL
  GROUP BY 1, 2)"""

# Sender ids with their partner and validity period.
PARTNER_LOOKUP = """
partner_lookup AS (
  SELECT DISTINCT i.edi_id, i.valid_from, i.valid_to, p.tp_code
  FROM partner_ids i JOIN trading_partners p ON i.tp_id = p.tp_id)"""

# Hourly '940' documents per partner: sender hours labelled and summed.
PARTNER_SERIES = SENDER_HOURS + "," + PARTNER_LOOKUP + """,
series AS (
  SELECT l.tp_code, h.ds, CAST(sum(h.orders) AS DOUBLE) AS y
  FROM sender_hours h JOIN partner_lookup l
    ON h.sender = l.edi_id AND l.valid_from <= CAST(h.ds AS DATE)
   AND (l.valid_to IS NULL OR CAST(h.ds AS DATE) < l.valid_to)
  GROUP BY 1, 2)"""

# Rolling-origin cutoffs: 365 days initial, 30 days apart, 90-day horizon.
CUTOFFS = """
bounds AS (SELECT tp_code, min(ds) AS first_ds, max(ds) AS last_ds FROM series GROUP BY 1),
cut_base AS (
  SELECT tp_code, last_ds - INTERVAL 90 DAY AS c0,
         CAST(floor((epoch(last_ds - INTERVAL 90 DAY) - epoch(first_ds + INTERVAL 365 DAY))
                    / (30 * 86400.0)) AS BIGINT) AS nmax
  FROM bounds),
cutoffs AS (
  SELECT tp_code, c0 - to_days(CAST(30 * i AS INTEGER)) AS cutoff
  FROM (SELECT tp_code, c0, unnest(generate_series(0, nmax)) AS i FROM cut_base WHERE nmax >= 0))"""

# Test rows of every fold with the size of its training history.
FOLDS = CUTOFFS + """,
folds AS (
  SELECT c.tp_code, c.cutoff, s.ds, s.y,
         (SELECT count(*) FROM series t WHERE t.tp_code = c.tp_code AND t.ds <= c.cutoff) AS n_train
  FROM cutoffs c JOIN series s
    ON s.tp_code = c.tp_code AND s.ds > c.cutoff AND s.ds <= c.cutoff + INTERVAL 90 DAY)"""

# US federal holidays (and observed days) for the years the tables span.
HOLIDAY_CALENDAR = """
years AS (SELECT unnest(generate_series(2019, 2026)) AS y),
rules AS (
  SELECT * FROM (VALUES
    ('New Year''s Day', 1, 1, NULL, NULL), ('Martin Luther King Jr. Day', 1, NULL, 1, 3),
    ('Washington''s Birthday', 2, NULL, 1, 3), ('Memorial Day', 5, NULL, 1, -1),
    ('Juneteenth', 6, 19, NULL, NULL), ('Independence Day', 7, 4, NULL, NULL),
    ('Labor Day', 9, NULL, 1, 1), ('Columbus Day', 10, NULL, 1, 2),
    ('Veterans Day', 11, 11, NULL, NULL), ('Thanksgiving', 11, NULL, 4, 4),
    ('Christmas Day', 12, 25, NULL, NULL)) AS r(holiday, mon, dom, dow, nth)),
actual AS (
  SELECT r.holiday,
         CASE WHEN r.dom IS NOT NULL THEN make_date(y.y, r.mon, r.dom)
              WHEN r.nth > 0 THEN make_date(y.y, r.mon, 1)
                   + CAST((r.dow - dayofweek(make_date(y.y, r.mon, 1)) + 7) % 7 + 7 * (r.nth - 1) AS INTEGER)
              ELSE last_day(make_date(y.y, r.mon, 1))
                   - CAST((dayofweek(last_day(make_date(y.y, r.mon, 1))) - r.dow + 7) % 7 AS INTEGER)
         END AS date
  FROM years y CROSS JOIN rules r
  WHERE r.holiday <> 'Juneteenth' OR y.y >= 2021),
calendar AS (
  SELECT date, holiday FROM actual
  UNION ALL
  SELECT CASE WHEN dayofweek(date) = 6 THEN date - 1 ELSE date + 1 END, holiday
  FROM actual WHERE dayofweek(date) IN (0, 6)),
holidays_by_date AS (SELECT date, list(DISTINCT holiday) AS hols FROM calendar GROUP BY 1)"""

# Latest saved fit per series, averaged over usable draws.
LATEST_MODELS = """
dedup AS (SELECT DISTINCT ON (model_id) * FROM saved_models ORDER BY model_id),
latest AS (SELECT tp_code, max(fitted_at) AS fitted_at FROM dedup GROUP BY 1),
usable AS (SELECT d.* FROM dedup d JOIN latest l ON d.tp_code = l.tp_code AND d.fitted_at = l.fitted_at
           WHERE len(d.beta) = len(d.feature_names)),
scalars AS (SELECT tp_code, avg(k) AS k, avg(m) AS m, avg(sigma_obs) AS sigma_obs,
                   arg_min(t_start, model_id) AS t_start, arg_min(t_span_seconds, model_id) AS t_span_seconds,
                   arg_min(y_scale, model_id) AS y_scale, arg_min(changepoints, model_id) AS changepoints,
                   arg_min(feature_names, model_id) AS feature_names, arg_min(seasons, model_id) AS seasons
            FROM usable GROUP BY 1),
dpos AS (SELECT tp_code, i, avg(delta[i]) AS v
         FROM (SELECT tp_code, delta, unnest(range(1, len(delta) + 1)) AS i FROM usable) GROUP BY 1, 2),
bpos AS (SELECT tp_code, i, avg(beta[i]) AS v
         FROM (SELECT tp_code, beta, unnest(range(1, len(beta) + 1)) AS i FROM usable) GROUP BY 1, 2),
models AS (
  SELECT s.*, (SELECT list(v ORDER BY i) FROM dpos d WHERE d.tp_code = s.tp_code) AS delta,
              (SELECT list(v ORDER BY i) FROM bpos b WHERE b.tp_code = s.tp_code) AS beta
  FROM scalars s)"""

# Hourly scores of every latest model: history span plus 500 hours, 70% interval, no clipping.
SAVED_SCORES = HOLIDAY_CALENDAR + "," + LATEST_MODELS + """,
hours AS (
  SELECT m.*, unnest(generate_series(m.t_start,
           m.t_start + to_seconds(m.t_span_seconds) + INTERVAL 500 HOUR, INTERVAL 1 HOUR)) AS ds
  FROM models m),
prepared AS (
  SELECT h.*, (epoch_us(h.ds) - epoch_us(h.t_start)) / 1000000.0 / h.t_span_seconds AS t,
         epoch_us(h.ds) / 86400000000.0 AS d, coalesce(c.hols, []::VARCHAR[]) AS hols
  FROM hours h LEFT JOIN holidays_by_date c ON CAST(h.ds AS DATE) = c.date),
parts AS (
  SELECT tp_code, ds, t, y_scale, sigma_obs, len(changepoints) AS s,
         coalesce(list_avg(list_transform(delta, lambda x: abs(x))), 0.0) AS b,
         k * t + m + coalesce(list_sum(list_transform(range(1, len(changepoints) + 1),
             lambda i: delta[i] * greatest(t - changepoints[i], 0.0))), 0.0) AS g,
         coalesce(list_sum(list_transform(range(1, len(feature_names) + 1), lambda i: beta[i] *
           CASE WHEN starts_with(feature_names[i], 'holiday_')
                THEN CASE WHEN list_contains(hols, substr(feature_names[i], 9)) THEN 1.0 ELSE 0.0 END
                WHEN regexp_extract(feature_names[i], '^(.*)_(sin|cos)_([0-9]+)$', 2) = 'sin'
                THEN sin(2 * pi() * CAST(regexp_extract(feature_names[i], '^(.*)_(sin|cos)_([0-9]+)$', 3) AS DOUBLE) * d
                         / list_filter(seasons, lambda x: x.name = regexp_extract(feature_names[i], '^(.*)_(sin|cos)_([0-9]+)$', 1))[1].period_days)
                ELSE cos(2 * pi() * CAST(regexp_extract(feature_names[i], '^(.*)_(sin|cos)_([0-9]+)$', 3) AS DOUBLE) * d
                         / list_filter(seasons, lambda x: x.name = regexp_extract(feature_names[i], '^(.*)_(sin|cos)_([0-9]+)$', 1))[1].period_days)
           END)), 0.0) AS xb
  FROM prepared),
scores AS (
  SELECT tp_code, ds, g, y_scale, xb, y_scale * g * (1 + xb) AS yhat,
         1.036433 * y_scale * sqrt(sigma_obs * sigma_obs
             + (1 + xb) * (1 + xb) * 2 * s * b * b * pow(greatest(t - 1, 0.0), 3) / 3) AS w
  FROM parts)"""

def _season_sum(season: str | None) -> str:
    """``X.beta`` over one season's features (or the holidays when ``season`` is None)."""
    test = ("starts_with(feature_names[i], 'holiday_')" if season is None
            else f"regexp_extract(feature_names[i], '^(.*)_(sin|cos)_([0-9]+)$', 1) = '{season}'")
    return f"""coalesce(list_sum(list_transform(range(1, len(feature_names) + 1), lambda i:
           CASE WHEN NOT ({test}) THEN 0.0
                WHEN starts_with(feature_names[i], 'holiday_')
                THEN beta[i] * CASE WHEN list_contains(hols, substr(feature_names[i], 9)) THEN 1.0 ELSE 0.0 END
                WHEN regexp_extract(feature_names[i], '^(.*)_(sin|cos)_([0-9]+)$', 2) = 'sin'
                THEN beta[i] * sin(2 * pi() * CAST(regexp_extract(feature_names[i], '^(.*)_(sin|cos)_([0-9]+)$', 3) AS DOUBLE) * d
                         / list_filter(seasons, lambda x: x.name = '{season}')[1].period_days)
                ELSE beta[i] * cos(2 * pi() * CAST(regexp_extract(feature_names[i], '^(.*)_(sin|cos)_([0-9]+)$', 3) AS DOUBLE) * d
                         / list_filter(seasons, lambda x: x.name = '{season}')[1].period_days)
           END)), 0.0)"""


# Trend, per-season and holiday contributions of the saved-model scores.
SAVED_COMPONENTS = SAVED_SCORES + """,
component_parts AS (
  SELECT tp_code, ds, y_scale, seasons,
         k * t + m + coalesce(list_sum(list_transform(range(1, len(changepoints) + 1),
             lambda i: delta[i] * greatest(t - changepoints[i], 0.0))), 0.0) AS g,
         """ + ",\n         ".join(f"{_season_sum(s)} AS x_{s}" for s in ("daily", "monthly", "weekly", "yearly")) + """,
         """ + _season_sum(None) + """ AS x_holidays
  FROM prepared)"""


# Actuals matched to clipped saved-model scores.
EVALUATION = PARTNER_SERIES + "," + SAVED_SCORES + """,
evaluation AS (
  SELECT s.tp_code, s.ds, s.y,
         CASE WHEN c.yhat < 0 THEN 0.0 ELSE c.yhat END AS yhat,
         CASE WHEN c.yhat + c.w < 0 THEN 0.0 ELSE c.yhat + c.w END AS yhat_upper,
         CASE WHEN c.yhat - c.w < 0 THEN 0.0 ELSE c.yhat - c.w END AS yhat_lower
  FROM series s JOIN scores c ON s.tp_code = c.tp_code AND s.ds = c.ds)"""

BLOCKS = {"partner_series": PARTNER_SERIES, "sender_hours": SENDER_HOURS,
          "partner_lookup": PARTNER_LOOKUP, "cutoffs": CUTOFFS, "folds": FOLDS,
          "holiday_calendar": HOLIDAY_CALENDAR, "saved_scores": SAVED_SCORES, "evaluation": EVALUATION,
          "saved_components": SAVED_COMPONENTS}


def reference_sql(job: str) -> str:
    """The SQL of ``job`` with its building blocks spliced in."""
    text = (HERE / f"{job}.sql").read_text()
    for name, block in BLOCKS.items():
        text = text.replace("{{" + name + "}}", block)
    return text


def all_reference_sql() -> dict[str, str]:
    return {p.stem: reference_sql(p.stem) for p in sorted(HERE.glob("*.sql"))}
