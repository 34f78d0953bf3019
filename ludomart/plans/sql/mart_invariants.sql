-- What each check comes to for correct marts, taken from the log alone.
WITH scoped AS {{scoped_events}},
registered AS {{registered_user_events}},
expected(check_name, total) AS (
    VALUES ('battle_zero', (SELECT count(DISTINCT user_id) FROM scoped)),
           ('day_zero', (SELECT count(DISTINCT user_id) FROM scoped)),
           ('installs', (SELECT count(DISTINCT user_id) FROM registered)),
           ('sticky_rows', (SELECT count(DISTINCT (event_time::DATE, utm_campaign, platform, country, app_version))
                            FROM registered)),
           ('weekly_users', (SELECT count(DISTINCT (user_id, date_trunc('week', event_time))) FROM scoped)),
           ('hourly_events', (SELECT count(*) FROM scoped)),
           ('won_battles', (SELECT count(*) FROM scoped WHERE event_name = 'battle_finish' AND result = 'win')),
           ('finished_battles', (SELECT count(*) FROM registered WHERE event_name = 'battle_finish'))
)
SELECT check_name, total AS left_value, total AS right_value, true AS holds FROM expected
