-- check_accepted_values: values outside the accepted sets of the calendar, channel and customer marts.
-- The calendar is generated within its bounds and the RFM labels come from a fixed rule, so only
-- channel types taken from the lookup can fall outside their set.
SELECT 'dim_channel' AS table_name, 'channel_type' AS column_name, channel_type AS value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM channel_lookup
WHERE channel_type IS NOT NULL AND channel_type NOT IN ('digital', 'physical', 'third_party')
GROUP BY channel_type
