item ->> 'id' AS id, item ->> 'name' AS name, item ->> 'brewery_type' AS brewery_type,
item ->> 'city' AS city, item ->> 'state' AS state, item ->> 'state_province' AS state_province,
item ->> 'country' AS country, item ->> 'address_1' AS address_1,
item ->> 'address_2' AS address_2, item ->> 'address_3' AS address_3, item ->> 'street' AS street,
item ->> 'postal_code' AS postal_code, item ->> 'phone' AS phone, item ->> 'latitude' AS latitude,
item ->> 'longitude' AS longitude, item ->> 'website_url' AS website_url
