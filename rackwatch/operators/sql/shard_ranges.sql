-- Contiguous balanced shards of the ordered server list (4 shards).
with s as (
  select distinct server_id, regexp_extract(server_id, '^SRV([0-9]+)$', 1)::hugeint as n
  from server_inventory where regexp_full_match(server_id, 'SRV[0-9]+')
),
o as (select *, row_number() over (order by n, server_id) - 1 as i, count(*) over () as total from s),
q as (select *, total // 4 as q, total % 4 as r from o),
k as (select server_id, n, case when i < r * (q + 1) then i // (q + 1) else r + (i - r * (q + 1)) // greatest(q, 1) end as shard from q)
select server_id, n::bigint as number, shard::integer as shard,
  min(n) over (partition by shard)::bigint as shard_first, max(n) over (partition by shard)::bigint as shard_last
from k
