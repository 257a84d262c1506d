SELECT DISTINCT * FROM (
    SELECT 'venue' AS entity, 'hopscotch' AS platform, CAST(operator_key AS VARCHAR) AS source_id,
           md5('hopscotch|operator|' || operator_key) AS key FROM operators
    UNION ALL SELECT 'venue', 'apex', CAST(site_no AS VARCHAR), md5('apex|site|' || site_no) FROM sites
    UNION ALL SELECT 'customer', 'hopscotch', CAST(patron_key AS VARCHAR), md5('hopscotch|patron|' || patron_key) FROM patrons
    UNION ALL SELECT 'customer', 'apex', site_no || '-' || profile_no, md5('apex|site=' || site_no || '|profile|' || profile_no) FROM profiles
    UNION ALL SELECT 'booking', 'hopscotch', CAST(reservation_key AS VARCHAR), md5('hopscotch|reservation|' || reservation_key) FROM reservation_versions
    UNION ALL SELECT 'booking', 'hopscotch', CAST(reservation_key AS VARCHAR), md5('hopscotch|reservation|' || reservation_key) FROM money_movements
    UNION ALL SELECT 'booking', 'apex', site_no || '-' || ticket_no, md5('apex|site=' || site_no || '|ticket|' || ticket_no) FROM tickets
    UNION ALL SELECT 'booking', 'apex', site_no || '-' || ticket_no, md5('apex|site=' || site_no || '|ticket|' || ticket_no) FROM settlements
    UNION ALL SELECT 'payment', 'hopscotch', CAST(movement_key AS VARCHAR), md5('hopscotch|movement|' || movement_key) FROM money_movements
    UNION ALL SELECT 'payment', 'apex', site_no || '-' || settle_no, md5('apex|site=' || site_no || '|settlement|' || settle_no) FROM settlements
)
