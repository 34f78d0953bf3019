SELECT * EXCLUDE (kind) RENAME (stage AS scene_number) FROM {{unlock_stages}} WHERE kind = 'scene_unlock'
