SELECT utm_campaign, platform, country, app_version, battle_number, result, leaved, count(*) AS battles
FROM {{battle_round_facts}} JOIN {{user_data}} USING (user_id)
GROUP BY ALL
