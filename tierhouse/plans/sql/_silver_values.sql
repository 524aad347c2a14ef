address_1, address_2, address_3, brewery_type, city, latitude, longitude, name, phone,
postal_code, state, state_province, website_url, country
