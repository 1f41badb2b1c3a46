WITH {{evaluation}},
e AS (SELECT * FROM evaluation WHERE yhat IS NOT NULL),
st AS (SELECT tp_code, count(*) AS n, sqrt(avg((y - yhat) ^ 2)) AS rmse, avg(abs(y - yhat)) AS mae,
              sum((y - yhat) ^ 2) AS sse, avg(y) AS ybar FROM e GROUP BY 1),
sst AS (SELECT e.tp_code, sum((e.y - st.ybar) ^ 2) AS sst FROM e JOIN st ON e.tp_code = st.tp_code GROUP BY 1)
SELECT st.tp_code, st.n, st.rmse, st.mae,
       CASE WHEN sst.sst > 0 THEN 1 - st.sse / sst.sst END AS r2
FROM st JOIN sst ON st.tp_code = sst.tp_code
