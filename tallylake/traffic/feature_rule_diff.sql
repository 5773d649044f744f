WITH requests AS (
    SELECT DISTINCT * FROM request_log
), clients AS (
    SELECT platform, channel, app_version, count(*) AS requests,
        TRY_CAST(string_split(app_version, '.') AS INTEGER[]) AS v
    FROM requests
    WHERE regexp_full_match(app_version, '[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}')
    GROUP BY platform, channel, app_version
), differences AS (
    SELECT 'biometricLogin' AS feature, * FROM clients
    WHERE platform = 'android' AND channel = 'beta' AND v[1] = 3 AND v[2] = 4
    UNION ALL
    SELECT 'inAppPurchase', * FROM clients
    WHERE platform IN ('ios', 'android') AND channel = 'internal' AND v[1] = 3 AND v[2] >= 8
)
SELECT feature, platform, channel, app_version, false AS legacy_allows, true AS table_allows,
    requests, count(*) OVER (PARTITION BY feature) AS feature_differences
FROM differences
