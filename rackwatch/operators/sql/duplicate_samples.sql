-- Server and reading times held by several valid rows, and whether they agree.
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
select server_id, timestamp, count(*) as copies,
  count(distinct (cpu_utilization, memory_utilization, disk_utilization, network_in, network_out, temperature,
                  power_consumption, fan_speed, disk_read, disk_write, rack_id)) = 1 as identical
from valid group by server_id, timestamp having count(*) >= 2
