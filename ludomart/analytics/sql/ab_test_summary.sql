WITH arms AS (
    SELECT arm, metric, count(*) AS users, avg(value) AS mean, var_samp(value) AS variance
    FROM {{user_outcomes}} UNPIVOT (value FOR metric IN (revenue, battles, returned))
    GROUP BY ALL
)
SELECT arms.*,
       (arms.mean - control.mean)
           / nullif(sqrt(arms.variance / arms.users + control.variance / control.users), 0) AS t_statistic
FROM arms LEFT JOIN arms control ON control.metric = arms.metric AND control.arm = 'off' AND arms.arm <> 'off'
