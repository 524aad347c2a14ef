[
    coalesce(name, ''), coalesce(brewery_type, ''), coalesce(city, ''), coalesce(state, ''),
    coalesce(state_province, ''), coalesce(country, ''), coalesce(address_1, ''),
    coalesce(address_2, ''), coalesce(address_3, ''), coalesce(street, ''),
    coalesce(postal_code, ''), coalesce(phone, ''), coalesce(latitude, '0'),
    coalesce(longitude, '0'), coalesce(website_url, '')
]
