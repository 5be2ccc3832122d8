-- Rule values with their alert band.
with valid as (
  select * from telemetry_landed
  where timestamp is not null and coalesce(server_id <> '', false) and coalesce(rack_id <> '', false)
    and coalesce(lower(cpu_utilization::varchar) not like '%nan%' and cpu_utilization between 0 and 100, false)
    and coalesce(lower(memory_utilization::varchar) not like '%nan%' and memory_utilization between 0 and 100, false)
    and coalesce(lower(disk_utilization::varchar) not like '%nan%' and disk_utilization between 0 and 100, false)
    and coalesce(lower(network_in::varchar) not like '%nan%' and network_in between 0 and 1000, false)
    and coalesce(lower(network_out::varchar) not like '%nan%' and network_out between 0 and 1000, false)
    and coalesce(lower(temperature::varchar) not like '%nan%' and temperature between 18 and 50, false)
    and coalesce(lower(power_consumption::varchar) not like '%nan%' and power_consumption between 250 and 850, false)
    and coalesce(lower(fan_speed::varchar) not like '%nan%' and fan_speed between 2000 and 7000, false)
    and coalesce(lower(disk_read::varchar) not like '%nan%' and disk_read between 0 and 800, false)
    and coalesce(lower(disk_write::varchar) not like '%nan%' and disk_write between 0 and 600, false)
)
select server_id, rack_id, timestamp, incident_type, value,
  case when value >= c then 'critical' when value >= w then 'warning' when value >= r then 'neutral' else 'recovery' end as band
from (
  select server_id, rack_id, timestamp, 'CPU_OVERLOAD' as incident_type, cpu_utilization as value, 80::double as w, 90::double as c, 75::double as r from valid union all
  select server_id, rack_id, timestamp, 'MEMORY_PRESSURE' as incident_type, memory_utilization as value, 80::double as w, 90::double as c, 75::double as r from valid union all
  select server_id, rack_id, timestamp, 'DISK_SATURATION' as incident_type, disk_utilization as value, 85::double as w, 95::double as c, 80::double as r from valid union all
  select server_id, rack_id, timestamp, 'OVERHEATING' as incident_type, temperature as value, 38::double as w, 42::double as c, 35::double as r from valid union all
  select server_id, rack_id, timestamp, 'NETWORK_CONGESTION' as incident_type, greatest(network_in, network_out) as value, 750::double as w, 900::double as c, 700::double as r from valid
) where value is not null and lower(value::varchar) not like '%nan%'
