WITH {{partner_series}}
SELECT tp_code, ds,
       flatten(list_transform([1.0, 30.5, 7.0, 365.0], lambda p:
         flatten(list_transform(range(1, 11), lambda n:
           [sin(2 * pi() * n * (epoch_us(ds) / 86400000000.0) / p),
            cos(2 * pi() * n * (epoch_us(ds) / 86400000000.0) / p)])))) AS features
FROM series
