WITH rules (feature, platform, general, early, channels) AS (
    VALUES
        ('biometricLogin', 'ios', [3, 2, 0], [3, 2, 0], ['beta', 'internal']),
        ('biometricLogin', 'android', [3, 5, 0], [3, 4, 0], ['internal']),
        ('inAppPurchase', 'ios', [4, 0, 0], [3, 8, 0], ['beta']),
        ('inAppPurchase', 'android', [4, 0, 0], [3, 8, 0], ['beta']),
        ('offlineCart', 'ios', [5, 0, 0], [4, 7, 0], ['beta', 'internal']),
        ('offlineCart', 'android', [4, 7, 0], [4, 10, 0], ['beta', 'internal'])
), checked AS (
    SELECT *, CASE
        WHEN NOT list_contains(channels, channel) THEN 'channel_missing'
        WHEN early > general THEN 'early_above_general' END AS fault
    FROM rules, (VALUES ('beta'), ('internal')) AS early_channels (channel)
), requests AS (
    SELECT call_id, platform, channel,
        TRY_CAST(string_split(app_version, '.') AS INTEGER[]) AS version
    FROM request_log WHERE regexp_full_match(app_version, '\d{1,9}\.\d{1,9}\.\d{1,9}')
)
SELECT feature, platform, channel, fault, count(DISTINCT call_id) FILTER (
    version >= least(general, early) AND version < greatest(general, early)
) AS calls
FROM checked LEFT JOIN requests USING (platform, channel)
WHERE fault IS NOT NULL
GROUP BY feature, platform, channel, fault
