-- Salvage events per involved vehicle.
SELECT id AS vehicle_id, claim_id, 'final' AS event_kind, final_salvage_amount_modified_date AS event_time,
       CAST(final_salvage_amount AS DECIMAL(38, 6)) AS amount
FROM involved_vehicles WHERE final_salvage_amount IS NOT NULL
UNION ALL
SELECT id, claim_id, 'expected', expected_salvage_amount_modified_date,
       CAST(expected_salvage_amount AS DECIMAL(38, 6))
FROM involved_vehicles WHERE expected_salvage_amount IS NOT NULL
UNION ALL
SELECT id, claim_id, 'expected_reversal', final_salvage_amount_modified_date,
       CAST(-expected_salvage_amount AS DECIMAL(38, 6))
FROM involved_vehicles
WHERE final_salvage_amount IS NOT NULL AND expected_salvage_amount IS NOT NULL AND salvage_lot_number IS NOT NULL
