SELECT user_id, install_date, utm_campaign, platform, country, app_version, stage AS photo_number,
       time_to_reach, battles
FROM {{unlock_stages}}
WHERE kind = 'new_photo'
