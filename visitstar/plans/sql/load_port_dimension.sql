SELECT iata_cd, port_type, port_name, elevation, continent, iso_country, iso_region, municipality, coordinates FROM ports
