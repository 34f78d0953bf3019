-- A peak can only begin at an event or at midnight, so those are the seconds looked at.
WITH spans AS (
    SELECT user_id, event_time AS start, event_time + INTERVAL 300 SECONDS AS stop FROM {{scoped_events}}
), pieces AS (
    SELECT user_id, start::DATE AS date, start, least(stop, start::DATE + 1) AS stop FROM spans
    UNION
    SELECT user_id, stop::DATE, stop::DATE, stop FROM spans WHERE stop > start::DATE + 1
), crowds AS (
    SELECT date, instant, count(DISTINCT user_id) AS online
    FROM (SELECT DISTINCT date, start AS instant FROM pieces) JOIN pieces USING (date)
    WHERE start <= instant AND instant < stop
    GROUP BY ALL
), added AS (
    SELECT date, epoch(stop - greatest(start, lag(stop) OVER (PARTITION BY user_id, date ORDER BY start, stop))) AS gain
    FROM pieces
)
SELECT *
FROM (SELECT date, max(online) AS peak_users, first(instant ORDER BY online DESC, instant) AS peak_time
      FROM crowds GROUP BY date)
JOIN (SELECT date, sum(gain)::BIGINT AS online_seconds FROM added GROUP BY date) USING (date)
