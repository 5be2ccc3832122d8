-- Every metric of every valid reading labelled against its operating range.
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
),
long as (
  select server_id, timestamp, 'cpu_utilization' as metric, cpu_utilization as value from valid union all
  select server_id, timestamp, 'memory_utilization' as metric, memory_utilization as value from valid union all
  select server_id, timestamp, 'disk_utilization' as metric, disk_utilization as value from valid union all
  select server_id, timestamp, 'network_in' as metric, network_in as value from valid union all
  select server_id, timestamp, 'network_out' as metric, network_out as value from valid union all
  select server_id, timestamp, 'temperature' as metric, temperature as value from valid union all
  select server_id, timestamp, 'power_consumption' as metric, power_consumption as value from valid union all
  select server_id, timestamp, 'fan_speed' as metric, fan_speed as value from valid union all
  select server_id, timestamp, 'disk_read' as metric, disk_read as value from valid union all
  select server_id, timestamp, 'disk_write' as metric, disk_write as value from valid
),
ranges as (
  select 'cpu_utilization' as metric, 20::double as lo, 75::double as hi, 90::double as w union all
  select 'memory_utilization' as metric, 30::double as lo, 75::double as hi, 90::double as w union all
  select 'disk_utilization' as metric, 30::double as lo, 80::double as hi, 90::double as w union all
  select 'network_in' as metric, 50::double as lo, 700::double as hi, 900::double as w union all
  select 'network_out' as metric, 50::double as lo, 700::double as hi, 900::double as w union all
  select 'temperature' as metric, 20::double as lo, 35::double as hi, 40::double as w union all
  select 'power_consumption' as metric, 300::double as lo, 600::double as hi, 750::double as w union all
  select 'fan_speed' as metric, 2500::double as lo, 5000::double as hi, 6500::double as w union all
  select 'disk_read' as metric, 20::double as lo, 500::double as hi, 700::double as w union all
  select 'disk_write' as metric, 10::double as lo, 300::double as hi, 500::double as w
)
select server_id, timestamp, l.metric, value,
  case when value < lo then 'low' when value <= hi then 'normal' when value <= w then 'warning' else 'critical' end as level
from long l join ranges r on r.metric = l.metric
