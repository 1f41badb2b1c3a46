WITH {{partner_series}}
SELECT tp_code, ds, y,
       CASE WHEN row_number() OVER (PARTITION BY tp_code ORDER BY ds DESC)
                 <= ceil(0.2 * count(*) OVER (PARTITION BY tp_code)) THEN 'test' ELSE 'train' END AS split
FROM series
