-- Distinct user records with an id, name and address flattened.
SELECT snapshot_ts, id, email, username, password,
       name.firstname AS name_first, name.lastname AS name_last,
       address.city AS address_city, address.street AS address_street,
       address.number AS address_number, address.zipcode AS address_zipcode,
       address.geolocation.lat AS address_geolocation_lat,
       address.geolocation.long AS address_geolocation_long, phone
FROM (SELECT DISTINCT * FROM user_feed WHERE id IS NOT NULL)
