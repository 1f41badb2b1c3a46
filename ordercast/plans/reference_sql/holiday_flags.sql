WITH {{partner_series}},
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
  FROM actual WHERE dayofweek(date) IN (0, 6))
SELECT DISTINCT s.tp_code, s.ds, c.holiday
FROM series s JOIN calendar c ON CAST(s.ds AS DATE) = c.date
