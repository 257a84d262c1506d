SELECT 'hopscotch_reservation_versions' AS tbl, (SELECT count(*) FROM reservation_versions) AS raw_rows,
       (SELECT count(*) FROM rv) AS staged_rows
UNION ALL SELECT 'hopscotch_money_movements', (SELECT count(*) FROM money_movements), (SELECT count(*) FROM mv)
UNION ALL SELECT 'apex_tickets', (SELECT count(*) FROM tickets), (SELECT count(*) FROM tk)
UNION ALL SELECT 'apex_settlements', (SELECT count(*) FROM settlements), (SELECT count(*) FROM se)
