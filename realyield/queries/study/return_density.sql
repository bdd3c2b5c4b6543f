-- uses: daily_returns, return_statistics
WITH points AS (
    SELECT kind, instrument, point_no, low + (high - low) * point_no / 199 AS x, std * pow(n, -1 / 5) AS bandwidth
    FROM (SELECT *, unnest(range(200))::INTEGER AS point_no FROM return_statistics WHERE kind <> 'inflation' AND high > low)
)
SELECT kind, instrument, point_no, x AS return_pct, bandwidth, if(estimate < 1e-12, 0, estimate) AS density
FROM (
    SELECT kind, instrument, point_no, x, bandwidth,
           avg(exp(-pow((x - return_pct) / bandwidth, 2) / 2) / sqrt(2 * pi()) / bandwidth) AS estimate
    FROM points JOIN daily_returns USING (kind, instrument) GROUP BY ALL
)
