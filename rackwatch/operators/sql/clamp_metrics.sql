-- Metrics clipped into their hard bounds.
select timestamp, server_id, rack_id,
  case when cpu_utilization is null or lower(cpu_utilization::varchar) like '%nan%' then cpu_utilization when cpu_utilization < 0 then 0::double when cpu_utilization > 100 then 100::double else cpu_utilization end as cpu_utilization,
  case when memory_utilization is null or lower(memory_utilization::varchar) like '%nan%' then memory_utilization when memory_utilization < 0 then 0::double when memory_utilization > 100 then 100::double else memory_utilization end as memory_utilization,
  case when disk_utilization is null or lower(disk_utilization::varchar) like '%nan%' then disk_utilization when disk_utilization < 0 then 0::double when disk_utilization > 100 then 100::double else disk_utilization end as disk_utilization,
  case when network_in is null or lower(network_in::varchar) like '%nan%' then network_in when network_in < 0 then 0::double when network_in > 1000 then 1000::double else network_in end as network_in,
  case when network_out is null or lower(network_out::varchar) like '%nan%' then network_out when network_out < 0 then 0::double when network_out > 1000 then 1000::double else network_out end as network_out,
  case when temperature is null or lower(temperature::varchar) like '%nan%' then temperature when temperature < 18 then 18::double when temperature > 50 then 50::double else temperature end as temperature,
  case when power_consumption is null or lower(power_consumption::varchar) like '%nan%' then power_consumption when power_consumption < 250 then 250::double when power_consumption > 850 then 850::double else power_consumption end as power_consumption,
  case when fan_speed is null or lower(fan_speed::varchar) like '%nan%' then fan_speed when fan_speed < 2000 then 2000::double when fan_speed > 7000 then 7000::double else fan_speed end as fan_speed,
  case when disk_read is null or lower(disk_read::varchar) like '%nan%' then disk_read when disk_read < 0 then 0::double when disk_read > 800 then 800::double else disk_read end as disk_read,
  case when disk_write is null or lower(disk_write::varchar) like '%nan%' then disk_write when disk_write < 0 then 0::double when disk_write > 600 then 600::double else disk_write end as disk_write
from telemetry_landed
