-- Bounds check per reading, with the failing metrics in schema order.
select timestamp, server_id, len(f) = 0 as bounds_ok, f as failed_metrics from (
  select timestamp, server_id, list_filter([
      case when not coalesce(lower(cpu_utilization::varchar) not like '%nan%' and cpu_utilization between 0 and 100, false) then 'cpu_utilization' end,
      case when not coalesce(lower(memory_utilization::varchar) not like '%nan%' and memory_utilization between 0 and 100, false) then 'memory_utilization' end,
      case when not coalesce(lower(disk_utilization::varchar) not like '%nan%' and disk_utilization between 0 and 100, false) then 'disk_utilization' end,
      case when not coalesce(lower(network_in::varchar) not like '%nan%' and network_in between 0 and 1000, false) then 'network_in' end,
      case when not coalesce(lower(network_out::varchar) not like '%nan%' and network_out between 0 and 1000, false) then 'network_out' end,
      case when not coalesce(lower(temperature::varchar) not like '%nan%' and temperature between 18 and 50, false) then 'temperature' end,
      case when not coalesce(lower(power_consumption::varchar) not like '%nan%' and power_consumption between 250 and 850, false) then 'power_consumption' end,
      case when not coalesce(lower(fan_speed::varchar) not like '%nan%' and fan_speed between 2000 and 7000, false) then 'fan_speed' end,
      case when not coalesce(lower(disk_read::varchar) not like '%nan%' and disk_read between 0 and 800, false) then 'disk_read' end,
      case when not coalesce(lower(disk_write::varchar) not like '%nan%' and disk_write between 0 and 600, false) then 'disk_write' end
    ], lambda x: x is not null) as f
  from telemetry_landed
)
