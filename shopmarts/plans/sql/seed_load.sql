-- seed_load: the channel lookup copied exactly.
SELECT channel_key, channel_name, channel_type FROM channel_lookup
