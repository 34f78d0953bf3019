-- Rounded in whole numbers, so that halves are exact.
WITH paired AS (
    SELECT *, dau * 10000 // mau AS hundredths, 2 * (dau * 10000 % mau) AS twice_the_rest
    FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM {{dau_dashboard}})
    LEFT JOIN {{mau_dashboard}} USING (month_start, utm_campaign, platform, country, app_version)
)
SELECT date, utm_campaign, platform, country, app_version, dau, coalesce(mau, 0) AS mau,
       coalesce((hundredths + (twice_the_rest + hundredths % 2 > mau)::INTEGER) / 100,
                'Infinity'::DOUBLE) AS sticky_dau_mau
FROM paired
