WITH tested AS (
    SELECT ab_jockers = 'on' AS treated, utm_campaign, platform, country, app_version
    FROM {{user_data}}
    WHERE ab_jockers IN ('on', 'off')
)
SELECT attribute, value, count(*) FILTER (treated) AS treated_users, count(*) FILTER (NOT treated) AS control_users,
       (treated_users / count(*) - 0.5) / sqrt(0.25 / count(*)) AS z_score
FROM (FROM tested UNPIVOT (value FOR attribute IN (utm_campaign, platform, country, app_version))
      UNION ALL BY NAME
      SELECT treated, 'all' AS attribute FROM tested)
GROUP BY attribute, value
