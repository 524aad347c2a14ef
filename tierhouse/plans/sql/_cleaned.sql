trim(address_1, ' ') AS address_1,
trim(address_2, ' ') AS address_2,
trim(address_3, ' ') AS address_3,
trim(brewery_type, ' ') AS brewery_type,
trim(city, ' ') AS city,
CASE WHEN regexp_full_match(latitude, $_decimal) THEN try_cast(latitude AS DOUBLE) END AS latitude,
CASE WHEN regexp_full_match(longitude, $_decimal) THEN try_cast(longitude AS DOUBLE) END AS longitude,
trim(name, ' ') AS name,
'+' || regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
postal_code,
trim(state, ' ') AS state,
trim(state_province, ' ') AS state_province,
website_url,
trim(country, ' ') AS country
