-- Every user feed row with structs flattened to underscore paths.
SELECT id, email, username, password,
       name.firstname AS name_firstname, name.lastname AS name_lastname,
       address.city AS address_city, address.street AS address_street,
       address.number AS address_number, address.zipcode AS address_zipcode,
       address.geolocation.lat AS address_geolocation_lat,
       address.geolocation.long AS address_geolocation_long, phone, snapshot_ts
FROM user_feed
