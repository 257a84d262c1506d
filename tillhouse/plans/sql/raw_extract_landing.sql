SELECT 'hopscotch_operators' AS tbl, (SELECT count(*) FROM operators) AS n
UNION ALL SELECT 'hopscotch_patrons', (SELECT count(*) FROM patrons)
UNION ALL SELECT 'hopscotch_reservation_versions', (SELECT count(*) FROM reservation_versions)
UNION ALL SELECT 'hopscotch_money_movements', (SELECT count(*) FROM money_movements)
UNION ALL SELECT 'apex_sites', (SELECT count(*) FROM sites)
UNION ALL SELECT 'apex_profiles', (SELECT count(*) FROM profiles)
UNION ALL SELECT 'apex_tickets', (SELECT count(*) FROM tickets)
UNION ALL SELECT 'apex_settlements', (SELECT count(*) FROM settlements)
UNION ALL SELECT 'rates_daily', (SELECT count(*) FROM rates_daily)
