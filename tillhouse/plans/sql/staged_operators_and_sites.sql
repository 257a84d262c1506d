SELECT 'hopscotch' AS platform, operator_key AS source_id, venue_name, vertical, currency, tz, is_test FROM op
UNION ALL
SELECT 'apex', site_no, venue_name, vertical, currency, tz, is_test FROM st
