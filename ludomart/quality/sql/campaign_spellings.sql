WITH spellings AS (
    SELECT utm_campaign, lower(nfc_normalize(trim(utm_campaign, ' '))) AS folded, count(*) AS users
    FROM {{user_data}}
    GROUP BY ALL
), campaigns AS (
    SELECT folded, first(utm_campaign ORDER BY users DESC, utm_campaign) AS usual_spelling,
           sum(users)::BIGINT AS campaign_users
    FROM spellings
    GROUP BY folded
    HAVING count(*) > 1
)
SELECT * EXCLUDE (folded) FROM spellings JOIN campaigns USING (folded)
