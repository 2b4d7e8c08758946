SELECT p.code,
       CASE WHEN near.ident IS NOT NULL THEN 'place' WHEN same.ident IS NOT NULL THEN 'code' END AS matched_by,
       coalesce(near.ident, same.ident) AS ident,
       CASE WHEN near.ident IS NOT NULL THEN near.type ELSE same.type END AS port_type,
       CASE WHEN near.ident IS NOT NULL THEN TRUE ELSE same.iso_region = 'US-' || p.state_cd END AS same_state
FROM (SELECT DISTINCT code, place, state_cd FROM port_labels) p
LEFT JOIN (
    SELECT l.code, a.ident, a.type
    FROM port_labels l JOIN airport_codes a
      ON a.iso_region = 'US-' || l.state_cd AND lower(trim(a.municipality)) = lower(trim(l.place))
    WHERE a.type IS DISTINCT FROM 'closed'
    QUALIFY row_number() OVER (
        PARTITION BY l.code
        ORDER BY CASE a.type WHEN 'large_airport' THEN 0 WHEN 'medium_airport' THEN 1
                             WHEN 'small_airport' THEN 2 ELSE 3 END, a.ident NULLS LAST, a.type) = 1
) near ON near.code = p.code
LEFT JOIN (
    SELECT * FROM airport_codes WHERE length(iata_code) = 3
    QUALIFY row_number() OVER (
        PARTITION BY iata_code
        ORDER BY type NULLS LAST, name NULLS LAST, elevation_ft NULLS LAST, continent NULLS LAST,
                 iso_country NULLS LAST, iso_region NULLS LAST, municipality NULLS LAST,
                 coordinates NULLS LAST, ident NULLS FIRST) = 1
) same ON same.iata_code = p.code
