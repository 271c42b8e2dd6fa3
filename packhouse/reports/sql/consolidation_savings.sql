SELECT
    recorded_at,
    count(DISTINCT (order_key, address)) AS shipments,
    count(DISTINCT address) AS addresses,
    count(DISTINCT regexp_replace(address, '[,\t-\r\x1c-\x1f\x85\pZ]', '', 'g')) AS loose_addresses,
    shipments - addresses AS parcels_saved,
    addresses - loose_addresses AS parcels_missed
FROM store_deliveries
WHERE regexp_matches(address, '[^\t-\r\x1c-\x1f\x85\pZ]')
GROUP BY recorded_at
