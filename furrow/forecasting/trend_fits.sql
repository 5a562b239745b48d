-- Lines and parabolas a + b t + c t^2 through each market's values up to each cutoff, from the
-- normal equations. Time t counts from the cutoff, and q is its square.
-- uses: sales_series
WITH training AS (
    SELECT market_id, cutoff, (year_start - cutoff)::DOUBLE AS t, t * t AS q,
           units_sold::DOUBLE AS y
    FROM (SELECT *, unnest([2020, 2021, 2022]) AS cutoff FROM sales_series)
    WHERE year_start <= cutoff
), moments AS (
    SELECT market_id, cutoff, unnest([1, 2]) AS degree, count(*)::INT AS n,
           sum(t) AS st, sum(q) AS sq, sum(y) AS sy,
           n * sq - st * st AS tt, n * sum(t * q) - st * sq AS tq, n * sum(q * q) - sq * sq AS qq,
           n * sum(t * y) - st * sy AS ty, n * sum(q * y) - sq * sy AS qy,
           n * sum(y * y) - sy * sy AS yy
    FROM training
    GROUP BY market_id, cutoff
)
SELECT market_id, cutoff, ['linear', 'quadratic'][degree] AS model, n AS n_train,
       if(degree = 2, (tt * qy - tq * ty) / nullif(tt * qq - tq * tq, 0), 0) AS c,
       (ty - c * tq) / nullif(tt, 0) AS b, (sy - b * st - c * sq) / n AS a,
       coalesce((b * ty + c * qy) / nullif(yy, 0), 1) AS r2
FROM moments
WHERE n > degree
