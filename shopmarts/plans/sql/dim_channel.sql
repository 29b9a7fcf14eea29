-- dim_channel: the channel seed copied exactly.
SELECT channel_key, channel_name, channel_type FROM channel_lookup
