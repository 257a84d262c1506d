SELECT t.site_no, t.ticket_no, s.iso_currency AS currency,
       CAST(CAST(t.gross_minor AS DECIMAL(20,0)) / CASE WHEN s.iso_currency IN ('JPY', 'KRW') THEN 1
                                                       WHEN s.iso_currency IN ('BHD', 'KWD', 'OMR') THEN 1000
                                                       ELSE 100 END AS DECIMAL(15,3)) AS price_gross
FROM tickets t LEFT JOIN sites s ON s.site_no = t.site_no
