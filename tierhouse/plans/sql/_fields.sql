id, name, brewery_type, city, state, state_province, country, address_1, address_2, address_3,
street, postal_code, phone, latitude, longitude, website_url
