-- Key presence per reading.
select timestamp, server_id, rack_id, timestamp is not null and coalesce(server_id <> '', false) and coalesce(rack_id <> '', false) as keys_ok from telemetry_landed
