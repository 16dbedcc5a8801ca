"""Reference SQL (DuckDB dialect) stating what some queries return, for tests.

Each statement reads the landed tables as views under their own names and is written
independently of the Spark code it checks.
"""

from __future__ import annotations

LATEST_VERSIONS = r"""
with logs as (
  select source, entity, key, updated_at, payload, _loaded_at from raw_log
  union all
  select 'shop', 'metros', key, updated_at, payload, _loaded_at from metro_log
), ranked as (
  select *, row_number() over (
    partition by source, entity, key
    order by updated_at desc, _loaded_at desc, payload desc nulls last) as rn
  from logs
)
select source, entity, key, updated_at, payload, _loaded_at from ranked where rn = 1
"""

STAGE_LEGACY_LINES = r"""
select distinct 'woo-li-' || cast(id as varchar) as order_item_key,
  'woo-' || cast(order_id as varchar) as order_key,
  cast(product_id as varchar) as woo_product_id, name as item_name, quantity,
  total as line_total,
  case when quantity is null or quantity = 0 then null else total / quantity end as unit_price,
  subtotal
from legacy_lines
"""

STAGE_LEGACY_PRODUCTS = r"""
select cast(id as varchar) as woo_product_id, name, type,
  cast(venue_id as varchar) as woo_venue_id, cast(tribe_wooticket_for_event as varchar) as woo_event_id,
  ticket_capacity, regular_price,
  case when tribe_wooticket_for_event is not null then 'ticket'
       when lower(name) like '%gift card%' or lower(name) like '%gift certificate%' then 'gift_card'
       else 'materials' end as product_kind
from legacy_products
"""

NEAREST_METRO_ZIPS = r"""
with latest as (
  select key, payload, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn
  from metro_log
), metros as (
  select key as metro_key,
    try_cast(json_extract_string(payload, '$.centerLatitude') as double) as lat,
    try_cast(json_extract_string(payload, '$.centerLongitude') as double) as lon,
    try_cast(json_extract_string(payload, '$.radiusMiles') as double) as miles
  from latest where rn = 1
), d as (
  select z.zip_code, m.metro_key,
    2 * 3958.8 * asin(least(1, sqrt(pow(sin(radians(m.lat - z.internal_point_lat) / 2), 2)
      + cos(radians(z.internal_point_lat)) * cos(radians(m.lat)) * pow(sin(radians(m.lon - z.internal_point_lon) / 2), 2)))) as dist,
    m.miles
  from zip_points z cross join metros m
), inside as (
  select *, row_number() over (partition by zip_code order by dist, metro_key) rn from d where dist <= miles
)
select z.zip_code, i.metro_key, i.dist as distance_miles
from zip_points z left join inside i on i.zip_code = z.zip_code and i.rn = 1
"""


STAGE_LEGACY_ORDERS = r"""
with one as (
  select *, row_number() over (partition by id order by date_updated_gmt desc) rn from legacy_orders
)
select 'woo-' || cast(id as varchar) as order_key, cast(id as varchar) as woo_order_id, status,
  date_created_gmt as created_at, date_paid_gmt as paid_at, date_updated_gmt as updated_at, currency, total,
  discount_total as discount, cast(customer_id as varchar) as woo_customer_id,
  case when parent_id is null or parent_id = 0 then null else 'woo-' || cast(parent_id as varchar) end as parent_order_key,
  billing_city, billing_state, billing_postcode as billing_zip
from one where rn = 1
"""

STAGE_LEGACY_EVENTS = r"""
select cast(id as varchar) as woo_event_id, title, status, url, event_utc_start_date as start_at, event_cost,
  cast(venue.venue_id as varchar) as woo_venue_id, cast(organizer_id as varchar) as woo_organizer_id,
  cast(try_strptime(event_start_date, '%Y-%m-%d %H:%M:%S') as date) as event_date,
  case when trim(event_timezone) = '' then null else event_timezone end as event_timezone
from legacy_events
"""

STAGE_ORDERS = r"""
with ranked as (
  select *, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn
  from raw_log where source = 'shop' and entity = 'orders'
), latest as (
  select key, updated_at,
    case when json_valid(payload) and json_type(payload::json) = 'OBJECT' then payload::json end as j
  from ranked where rn = 1
)
select key as order_key, j->>'orderNumber' as order_number, j->>'status' as status, j->>'source' as source,
  j->>'currency' as currency,
  try_cast(regexp_replace(j->>'createdAt', '(\.\d{6})\d+', '\1') as timestamptz) as created_at,
  try_cast(regexp_replace(j->>'paidAt', '(\.\d{6})\d+', '\1') as timestamptz) as paid_at,
  updated_at,
  try_cast(j->>'subtotalCents' as double) / 100 as subtotal, try_cast(j->>'discountCents' as double) / 100 as discount,
  try_cast(j->>'serviceFeeCents' as double) / 100 as service_fee,
  try_cast(j->>'giftCardAmountCents' as double) / 100 as gift_card_applied,
  try_cast(j->>'totalCents' as double) / 100 as total,
  j->>'promoCode' as promo_code, j->>'customerHash' as customer_hash, j->>'billingZip' as billing_zip,
  lower(j->>'checkoutSessionKey') as checkout_session_key, j->>'stripeCheckoutSessionId' as stripe_checkout_session_id,
  j->>'wordpressOrderId' as wordpress_order_id
from latest
"""

SEARCH_TOTALS_DAILY = r"""
with ranked as (
  select *, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn
  from raw_log where source = 'search' and entity = 'totals'
), latest as (
  select payload::json as j from ranked
  where rn = 1 and json_valid(payload) and json_type(payload::json) = 'OBJECT'
)
select j->>'property' as property, cast(j->>'date' as date) as date,
  coalesce(try_cast(j->>'clicks' as bigint), 0) as clicks, coalesce(try_cast(j->>'impressions' as bigint), 0) as impressions,
  try_cast(j->>'ctr' as double) as ctr, try_cast(j->>'position' as double) as position
from latest
"""

TOP_SEARCH_TERMS = r"""
with ranked as (
  select *, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn
  from raw_log where source = 'search' and entity = 'page_query'
), latest as (
  select payload::json as j from ranked
  where rn = 1 and json_valid(payload) and json_type(payload::json) = 'OBJECT'
), g as (
  select j->>'query' as query, sum(coalesce(try_cast(j->>'clicks' as bigint), 0)) as clicks,
    sum(coalesce(try_cast(j->>'impressions' as bigint), 0)) as impressions
  from latest
  where cast(j->>'date' as date) between date '2026-10-25' and date '2026-10-31'
  group by 1
)
select cast(row_number() over (order by clicks desc, query asc nulls last) as integer) as rank, query,
  cast(clicks as bigint) as clicks, cast(impressions as bigint) as impressions
from g order by clicks desc, query asc nulls last limit 12
"""

BRIDGE_ORDERS = r"""
with hits as (
  select event_timestamp, user_pseudo_id,
    (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value as sid,
    (list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value as tid_param,
    ecommerce.transaction_id as tid_ecom
  from web_hits
  where event_name = 'purchase' and regexp_full_match(shard, '\d{8}') and event_date >= '20250101'
), keyed as (
  select event_timestamp,
    user_pseudo_id || '.' || cast(coalesce(sid.int_value, try_cast(trim(sid.string_value) as bigint)) as varchar) as session_key,
    trim(coalesce(tid_ecom, tid_param)) as tid
  from hits
  where user_pseudo_id is not null and coalesce(sid.int_value, try_cast(trim(sid.string_value) as bigint)) is not null
), orders as (
  select *, case
      when regexp_full_match(tid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') then lower(tid)
      when regexp_full_match(tid, '\d+') then 'woo-' || tid end as order_key
  from keyed
), ranked as (
  select *, row_number() over (partition by order_key order by event_timestamp, session_key) rn,
    count(*) over (partition by order_key) as purchase_hits
  from orders where order_key is not null
)
select order_key, session_key, make_timestamp(event_timestamp) as purchased_at, purchase_hits
from ranked where rn = 1
"""

PROMOTION_STREAKS = r"""
with runs as (
  select run_at from (select distinct run_at from geo_targets) order by run_at desc limit 12
), h as (
  select round(lat, 2) as lat2, round(lng, 2) as lng2, g.run_at, max(coalesce(classes, 0)) as classes
  from geo_targets g join runs using (run_at)
  where kind = 'radius'
  group by 1, 2, 3
), ranked as (
  select *, row_number() over (partition by lat2, lng2 order by run_at desc) k from h
)
select lat2, lng2, count(*) as runs_seen,
  case when count(*) >= 4 then min(case when k <= 4 then classes end) end as last4_min,
  count(*) >= 4 and min(case when k <= 4 then classes end) >= 13 as promoted
from ranked group by 1, 2
"""


SESSIONIZE = r"""
with h as (
  select *,
    (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value as sid,
    (list_filter(event_params, lambda p: p.key = 'page_location'))[1].value.string_value as page_location,
    (list_filter(event_params, lambda p: p.key = 'source'))[1].value.string_value as ep_source0,
    (list_filter(event_params, lambda p: p.key = 'medium'))[1].value.string_value as ep_medium0,
    (list_filter(event_params, lambda p: p.key = 'campaign'))[1].value.string_value as ep_campaign0,
    (list_filter(event_params, lambda p: p.key = 'session_engaged'))[1].value as eng
  from web_hits
  where regexp_full_match(shard, '\d{8}') and event_date >= '20250101'
), f as (
  select user_pseudo_id, coalesce(sid.int_value, try_cast(trim(sid.string_value) as bigint)) as ga_session_id,
    make_timestamp(event_timestamp) as ts, strptime(event_date, '%Y%m%d')::date as d, event_name, page_location,
    case when lower(trim(ep_source0)) in ('', '(not set)') then null else ep_source0 end as ep_source,
    case when lower(trim(ep_medium0)) in ('', '(not set)') then null else ep_medium0 end as ep_medium,
    case when lower(trim(ep_campaign0)) in ('', '(not set)') then null else ep_campaign0 end as ep_campaign,
    coalesce(eng.int_value, try_cast(trim(eng.string_value) as bigint)) as engaged,
    case when lower(trim(session_traffic_source_last_click.manual_campaign.source)) in ('', '(not set)') then null
         else session_traffic_source_last_click.manual_campaign.source end as lc_source,
    case when lower(trim(session_traffic_source_last_click.manual_campaign.medium)) in ('', '(not set)') then null
         else session_traffic_source_last_click.manual_campaign.medium end as lc_medium,
    case when lower(trim(session_traffic_source_last_click.manual_campaign.campaign_name)) in ('', '(not set)') then null
         else session_traffic_source_last_click.manual_campaign.campaign_name end as lc_campaign,
    session_traffic_source_last_click.google_ads_campaign.campaign_id as gid,
    session_traffic_source_last_click.google_ads_campaign.campaign_name as gname,
    collected_traffic_source.gclid as gclid, device.category as device_category,
    case when lower(trim(geo.country)) in ('', '(not set)') then null else geo.country end as country,
    case when lower(trim(geo.region)) in ('', '(not set)') then null else geo.region end as region,
    case when lower(trim(geo.city)) in ('', '(not set)') then null else geo.city end as city
  from h
)
select user_pseudo_id || '.' || cast(ga_session_id as varchar) as session_key, user_pseudo_id,
  min(ts) as session_start_at, min(d) as session_date,
  arg_min(page_location, (ts, page_location)) filter (where page_location is not null) as landing_page,
  coalesce(max(lc_source), arg_min(ep_source, (ts, ep_source)) filter (where ep_source is not null)) as raw_source,
  coalesce(max(lc_medium), arg_min(ep_medium, (ts, ep_medium)) filter (where ep_medium is not null)) as raw_medium,
  coalesce(max(lc_campaign), arg_min(ep_campaign, (ts, ep_campaign)) filter (where ep_campaign is not null)) as campaign,
  max(gid) as google_ads_campaign_id, max(gname) as google_ads_campaign_name, max(gclid) as gclid,
  coalesce(bool_or(engaged = 1), false) as engaged, count(*) filter (where event_name = 'page_view') as page_views,
  min(device_category) as device_category, min(country) as country, min(region) as region, min(city) as city
from f
where user_pseudo_id is not null and ga_session_id is not null
group by user_pseudo_id, ga_session_id
"""

CONFORM_TICKETS = r"""
with t as (
  select key, payload, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn
  from raw_log where source = 'shop' and entity = 'tickets'
), o as (
  select key, payload, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn
  from raw_log where source = 'shop' and entity = 'orders'
), tickets as (
  select key as ticket_key,
    case when json_valid(payload) and json_type(payload::json) = 'OBJECT' then payload::json end as j
  from t where rn = 1
), orders as (
  select key as order_key,
    case when json_valid(payload) and json_type(payload::json) = 'OBJECT' then payload::json end as j
  from o where rn = 1
)
select ticket_key, t.j->>'orderKey' as order_key, t.j->>'eventKey' as event_key, t.j->>'status' as status,
  case when o.j->>'source' = 'wordpressImport' then 'legacy' else 'current' end as era,
  cast(timezone('America/New_York',
    try_cast(regexp_replace(o.j->>'createdAt', '(\.\d{6})\d+', '\1') as timestamptz)) as date) as business_date
from tickets t left join orders o on o.order_key = t.j->>'orderKey'
"""

CONFORM_INSTRUCTORS = r"""
with r as (
  select key, payload, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn
  from raw_log where source = 'shop' and entity = 'instructors'
), cur as (
  select key as instructor_key,
    case when json_valid(payload) and json_type(payload::json) = 'OBJECT' then payload::json end as j
  from r where rn = 1
)
select instructor_key, j->>'name' as name, j->>'city' as city, j->>'state' as state,
  j->>'wordpressSourceId' as wordpress_source_id, 'cms' as instructor_source
from cur
union all
select 'woo-org-' || cast(oid as varchar), null, null, null, cast(oid as varchar), 'woo_archive'
from (select distinct organizer_id as oid from legacy_events where organizer_id is not null)
where cast(oid as varchar) not in (select j->>'wordpressSourceId' from cur where j->>'wordpressSourceId' is not null)
"""

CAMPAIGN_PACING = r"""
with ranked as (
  select *, row_number() over (partition by campaign_id
    order by _data_date desc, segments_date desc, segments_ad_network_type desc) as rn
  from ad_stats
), latest as (
  select campaign_id, campaign_name, campaign_status as status, campaign_budget_id as budget_id,
    campaign_budget_amount_micros / 1e6 as daily_budget
  from ranked where rn = 1
), sums as (
  select campaign_id,
    sum(case when segments_date = date '2026-10-31' then metrics_cost_micros else 0 end) / 1e6 as cost_yesterday,
    sum(case when segments_date between date '2026-10-25' and date '2026-10-31' then metrics_cost_micros else 0 end) / 1e6 as cost_7d,
    sum(case when segments_date between date '2026-10-25' and date '2026-10-31' then metrics_clicks else 0 end) as clicks_7d,
    sum(case when segments_date between date '2026-10-25' and date '2026-10-31' then metrics_impressions else 0 end) as impressions_7d,
    sum(case when segments_date between date '2026-10-25' and date '2026-10-31' then metrics_conversions else 0 end) as conversions_7d
  from ad_stats group by campaign_id
), per as (
  select l.*, cost_yesterday, cost_7d, clicks_7d, impressions_7d, conversions_7d
  from sums join latest l using (campaign_id)
)
select cast(row_number() over (order by cost_7d desc, campaign_id) as integer) as rank, campaign_id, campaign_name, status,
  daily_budget, cost_yesterday, cost_7d, cast(clicks_7d as bigint) as clicks_7d, cast(impressions_7d as bigint) as impressions_7d,
  conversions_7d, clicks_7d / nullif(impressions_7d, 0) as ctr_7d, cost_7d / nullif(clicks_7d, 0) as cpc_7d,
  case when impressions_7d = 0 then 'no_impressions_7d' when cost_yesterday >= 0.95 * daily_budget then 'budget_95'
       when coalesce(status, '') != 'ENABLED' then 'status' end as flag
from per
union all
select null, null, null, null, (select sum(b) from (select budget_id, max(daily_budget) as b from per where budget_id is not null group by 1)),
  sum(cost_yesterday), sum(cost_7d), cast(sum(clicks_7d) as bigint), cast(sum(impressions_7d) as bigint), sum(conversions_7d),
  sum(clicks_7d) / nullif(sum(impressions_7d), 0), sum(cost_7d) / nullif(sum(clicks_7d), 0), null
from per
"""


TRANSFER_ROOTS = r"""
with o as (
  select * from (select *, row_number() over (partition by id order by date_updated_gmt desc) rn from legacy_orders) where rn = 1
), tl as (
  select distinct l.id, l.order_id, l.quantity, l.total
  from legacy_lines l join legacy_products p on p.id = l.product_id
  where p.tribe_wooticket_for_event is not null
), nodes as (
  select id, nullif(parent_id, 0) as parent_id,
    case when status in ('completed', 'processing', 'refunded') and total > 0 then 'root'
         when status in ('completed', 'processing', 'refunded') and total = 0 and nullif(parent_id, 0) is not null
              and exists (select 1 from tl where tl.order_id = o.id and tl.total > 0) then 'transfer' end as kind,
    coalesce(date_paid_gmt, date_created_gmt) as ts
  from o
), n as (select * from nodes where kind is not null),
t as (select * from nodes where kind = 'transfer'),
w as (
  select t.id, t.parent_id, t.ts,
    n1.kind k1, n1.parent_id p1, n2.kind k2, n2.parent_id p2, n3.kind k3, n3.parent_id p3,
    n4.kind k4, n4.parent_id p4, n5.kind k5
  from t
  left join n n1 on n1.id = t.parent_id
  left join n n2 on n2.id = n1.parent_id and n1.kind = 'transfer'
  left join n n3 on n3.id = n2.parent_id and n2.kind = 'transfer'
  left join n n4 on n4.id = n3.parent_id and n3.kind = 'transfer'
  left join n n5 on n5.id = n4.parent_id and n4.kind = 'transfer'
)
select 'woo-' || cast(id as varchar) as order_key, 'woo-' || cast(parent_id as varchar) as parent_order_key,
  'woo-' || cast(case when k1 = 'root' then parent_id when k2 = 'root' then p1 when k3 = 'root' then p2
                      when k4 = 'root' then p3 when k5 = 'root' then p4 end as varchar) as root_order_key,
  cast(case when k1 = 'root' then 1 when k2 = 'root' then 2 when k3 = 'root' then 3 when k4 = 'root' then 4
            when k5 = 'root' then 5 end as integer) as depth,
  ts as transferred_at,
  (select sum(coalesce(quantity, 1)) from tl where tl.order_id = w.id) as ticket_seats
from w
"""


REPAIR_ATTRIBUTION = r"""
with s as (""" + SESSIONIZE + r"""),
r1 as (
  select *, gclid is not null and coalesce(lower(raw_medium), 'organic') = 'organic' as untagged from s
), r2 as (
  select session_key, user_pseudo_id, session_start_at, session_date, gclid,
    case when untagged then 'google' else raw_source end as src,
    case when untagged then 'cpc' else raw_medium end as med,
    case when untagged then google_ads_campaign_name else campaign end as camp
  from r1
), r3 as (
  select *, coalesce(lower(src) in ('accounts.google.com', 'checkout.stripe.com', 'stripe.com')
                     or ends_with(lower(src), '.stripe.com'), false) as phantom
  from r2
), r4 as (
  select *,
    lag(src) over w as p_src, lag(med) over w as p_med, lag(camp) over w as p_camp,
    lag(session_start_at) over w as p_start, lag(phantom) over w as p_phantom
  from r3
  window w as (partition by user_pseudo_id order by session_start_at, session_key)
), r5 as (
  select *, phantom and p_src is not null and not p_phantom
    and floor((epoch_us(session_start_at) - epoch_us(p_start)) / 60000000) <= 30 as inherit
  from r4
)
select session_key, user_pseudo_id, session_start_at, session_date,
  coalesce(case when inherit then p_src when phantom then '(direct)' else src end, '(direct)') as source,
  coalesce(case when inherit then p_med when phantom then '(none)' else med end, '(none)') as medium,
  case when inherit then p_camp when phantom then null else camp end as campaign,
  gclid, inherit as phantom_repaired
from r5
"""


HOLD_SEATS = r"""
with roots as (""" + TRANSFER_ROOTS + r"""),
tl as (
  select distinct 'woo-li-' || cast(l.id as varchar) as order_item_key, 'woo-' || cast(l.order_id as varchar) as order_key,
    coalesce(l.quantity, 1) as seats
  from legacy_lines l join legacy_products p on p.id = l.product_id
  where p.tribe_wooticket_for_event is not null
), root_seats as (
  select order_key, sum(seats) as root_seats from tl group by 1
), lines as (
  select tl.order_item_key, tl.order_key, r.root_order_key, tl.seats, r.transferred_at,
    tl.order_key in (select parent_order_key from roots) as moved_on,
    try_cast(regexp_extract(tl.order_key, '(\d+)$', 1) as bigint) as num,
    rs.root_seats
  from tl join roots r on r.order_key = tl.order_key
  left join root_seats rs on rs.order_key = r.root_order_key
), ranked as (
  select *, row_number() over w as hold_rank,
    coalesce(sum(seats) over (w rows between unbounded preceding and 1 preceding), 0) as before
  from lines where root_order_key is not null and not moved_on
  window w as (partition by root_order_key order by transferred_at desc nulls last, num desc nulls last, order_item_key)
)
select order_item_key, order_key, root_order_key, seats, cast(hold_rank as integer) as hold_rank,
  case when root_seats is null then seats else greatest(0, least(seats, root_seats - before)) end as seats_held,
  (case when root_seats is null then seats else greatest(0, least(seats, root_seats - before)) end) = 0 as superseded
from ranked
union all
select order_item_key, order_key, root_order_key, seats, null,
  case when moved_on then 0 else seats end,
  root_order_key is not null and (case when moved_on then 0 else seats end) = 0
from lines where root_order_key is null or moved_on
"""


STAGE_LEDGER = r"""
with ranked as (
  select *, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn
  from raw_log where source = 'payments' and entity = 'balance_transactions'
), latest as (
  select key, regexp_replace(payload, '([:\[,]\s*)(-?Infinity|NaN)(\s*[,\]}])', '\1null\3', 'g') as p from ranked where rn = 1
), parsed as (
  select key, case when json_valid(p) and json_type(p::json) = 'OBJECT' then p::json end as j from latest
), src as (
  select key, j, j->'source' as s, json_type(j->'source') = 'OBJECT' as is_obj from parsed
), typed as (
  select *, case when is_obj then s->>'object' end as kind,
    case when is_obj and s->>'object' = 'charge' then s->'metadata' end as m
  from src
)
select key as txn_id, j->>'type' as type, j->>'reporting_category' as reporting_category,
  to_timestamp(try_cast(j->>'created' as bigint)) as created_at,
  try_cast(j->>'amount' as double) / 100 as amount, try_cast(j->>'fee' as double) / 100 as fee,
  try_cast(j->>'net' as double) / 100 as net, j->>'currency' as currency,
  case when is_obj then s->>'id' else j->>'source' end as source_id,
  kind as source_object,
  case when kind = 'charge' then s->>'id'
       when kind in ('refund', 'dispute') then
         case when json_type(s->'charge') = 'OBJECT' then s->'charge'->>'id' else s->>'charge' end end as charge_id,
  case when kind = 'refund' then s->>'id' end as refund_id,
  case when kind in ('charge', 'refund', 'dispute') then
    case when json_type(s->'payment_intent') = 'OBJECT' then s->'payment_intent'->>'id' else s->>'payment_intent' end end
    as payment_intent_id,
  lower(case when not contains(m->>'CheckoutSessionKey', '@') then m->>'CheckoutSessionKey' end) as checkout_session_key,
  case when not contains(m->>'OrderNumber', '@') then m->>'OrderNumber' end as order_number,
  case when not contains(m->>'order_id', '@') then m->>'order_id' end as woo_order_id,
  case when kind = 'charge' then nullif(regexp_extract(s->>'description', 'Order #?(\d+)', 1), '') end as order_ref,
  lower(case when not contains(m->>'AdHocChargeGuid', '@') then m->>'AdHocChargeGuid' end) as adhoc_charge_key,
  case when kind = 'charge' then sha256(nullif(lower(regexp_replace(coalesce(
    nullif(regexp_replace(s->>'receipt_email', '^\s+|\s+$', '', 'g'), ''),
    nullif(regexp_replace(s->'billing_details'->>'email', '^\s+|\s+$', '', 'g'), ''),
    nullif(regexp_replace(s->'metadata'->>'customer_email', '^\s+|\s+$', '', 'g'), ''),
    nullif(regexp_replace(s->'metadata'->>'Customer Email', '^\s+|\s+$', '', 'g'), '')), '^\s+|\s+$', '', 'g')), '')) end
    as customer_hash
from typed
"""

MATCH_PAYMENTS = r"""
with ledger as (""" + STAGE_LEDGER + r"""),
orders as (""" + STAGE_ORDERS + r"""),
deciding as (
  select * from (
    select *, row_number() over (partition by charge_id order by created_at nulls last, txn_id) rn
    from ledger where source_object = 'charge' and charge_id is not null
  ) where rn = 1
), by_session as (
  select checkout_session_key, order_key from (
    select *, row_number() over (partition by checkout_session_key
      order by case when status in ('Paid', 'Partial Refund', 'Refunded') then 0 else 1 end, created_at desc nulls last, order_key) rn
    from orders where checkout_session_key is not null) where rn = 1
), by_number as (
  select order_number, order_key from (
    select *, row_number() over (partition by order_number order by created_at desc nulls last, order_key) rn
    from orders where order_number is not null) where rn = 1
), decided as (
  select d.charge_id, d.customer_hash,
    case when s.order_key is not null then s.order_key when n.order_key is not null then n.order_key
         when d.woo_order_id is not null then 'woo-' || d.woo_order_id
         when d.order_ref is not null then 'woo-' || d.order_ref end as order_key,
    case when s.order_key is not null then 'checkout_session' when n.order_key is not null then 'order_number'
         when d.woo_order_id is not null then 'woo_metadata' when d.order_ref is not null then 'woo_description'
         when d.adhoc_charge_key is not null then 'adhoc' else 'none' end as match_method
  from deciding d
  left join by_session s on s.checkout_session_key = d.checkout_session_key
  left join by_number n on n.order_number = d.order_number
)
select l.txn_id, l.charge_id, x.order_key, coalesce(x.match_method, 'none') as match_method, x.customer_hash
from ledger l left join decided x on x.charge_id = l.charge_id
"""


CLASSIFY_SESSIONS = r"""
with r as (""" + REPAIR_ATTRIBUTION + r"""),
s as (""" + SESSIONIZE + r"""),
j as (
  select r.session_key, r.session_date, lower(r.source) as src, lower(r.medium) as med, r.source as raw_src, r.gclid,
    s.landing_page
  from r join s using (session_key)
)
select session_key, session_date,
  case
    when gclid is not null or (med in ('cpc', 'ppc', 'paidsearch', 'paid_search') and src in ('google', 'bing', 'yahoo', 'duckduckgo')) then 'Paid Search'
    when med in ('cpc', 'ppc', 'paid', 'paidsocial', 'paid_social', 'paid-social', 'social_paid') then 'Paid Social'
    when src in ('facebook', 'instagram', 'fb', 'ig', 'm.facebook.com', 'l.facebook.com', 'l.instagram.com', 'pinterest',
                 'pinterest.com', 'tiktok', 'linkedin', 'twitter', 't.co', 'youtube') then 'Organic Social'
    when med = 'organic' or src in ('google', 'bing', 'yahoo', 'duckduckgo', 'ecosia') then 'Organic Search'
    when med in ('email', 'e-mail', 'newsletter') or contains(src, 'klaviyo') then 'Email'
    when raw_src is null or raw_src = '(direct)' then 'Direct'
    when med = 'referral' then 'Referral'
    else 'Other' end as channel,
  case when landing_page is null then null
       when regexp_extract(landing_page, '^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?#]*([^?#]*)', 1) = '' then '/'
       else regexp_extract(landing_page, '^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?#]*([^?#]*)', 1) end as landing_path,
  case when session_date < date '2026-06-19' then 'legacy' else 'current' end as era
from j
"""


STAGE_EVENTS = r"""
with ranked as (
  select *, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn
  from raw_log where source = 'shop' and entity = 'events'
), latest as (
  select key, updated_at, case when json_valid(payload) and json_type(payload::json) = 'OBJECT' then payload::json end as j
  from ranked where rn = 1
)
select key as event_key, j->>'title' as title, j->>'urlPath' as url_path,
  case when regexp_full_match(j->>'eventDate', '\d{4}-\d{2}-\d{2}') then try_cast(j->>'eventDate' as date) end as event_date,
  j->>'startTime' as start_time, j->>'endTime' as end_time, j->>'timeZone' as time_zone,
  try_cast(regexp_replace(j->>'startAtUtc', '(\.\d{6})\d+', '\1') as timestamptz) as start_at_utc,
  try_cast(regexp_replace(j->>'endAtUtc', '(\.\d{6})\d+', '\1') as timestamptz) as end_at_utc,
  j->>'venueKey' as venue_key, j->>'metroKey' as metro_key, j->>'instructorKey' as instructor_key,
  j->>'category' as category, j->>'eventType' as event_type, j->>'theme' as theme, j->>'status' as status,
  try_cast(j->>'capacity' as bigint) as capacity, try_cast(j->>'ticketPriceCents' as double) / 100 as ticket_price,
  try_cast(j->>'isVirtual' as boolean) as is_virtual, try_cast(j->>'noTickets' as boolean) as no_tickets,
  j->>'wordpressSourceId' as wordpress_source_id,
  try_cast(regexp_replace(j->>'createdAt', '(\.\d{6})\d+', '\1') as timestamptz) as created_at,
  updated_at
from latest
"""

STAGE_METROS = r"""
with ranked as (
  select *, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn
  from metro_log
), latest as (
  select key, updated_at, case when json_valid(payload) and json_type(payload::json) = 'OBJECT' then payload::json end as j
  from ranked where rn = 1
)
select key as metro_key, j->>'name' as name, j->>'slug' as slug, j->>'urlPath' as url_path, j->>'state' as state,
  j->>'centerPlace' as center_place, try_cast(j->>'centerLatitude' as double) as center_latitude,
  try_cast(j->>'centerLongitude' as double) as center_longitude, try_cast(j->>'radiusMiles' as bigint) as radius_miles,
  try_cast(j->>'createdAt' as timestamptz) as created_at, updated_at
from latest
"""

SEARCH_PAGE_DAILY = r"""
with ranked as (
  select *, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn
  from raw_log where source = 'search' and entity = 'page'
), latest as (
  select payload::json as j from ranked
  where rn = 1 and json_valid(payload) and json_type(payload::json) = 'OBJECT'
)
select j->>'property' as property, cast(j->>'date' as date) as date, j->>'page' as page,
  nullif(regexp_extract(j->>'page', '^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?#]*([^?#]*)', 1), '') as page_path,
  coalesce(try_cast(j->>'clicks' as bigint), 0) as clicks, coalesce(try_cast(j->>'impressions' as bigint), 0) as impressions,
  try_cast(j->>'position' as double) as position
from latest
"""

STAGE_SEARCH_PAGE_QUERY = r"""
with ranked as (
  select *, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn
  from raw_log where source = 'search' and entity = 'page_query'
), latest as (
  select key, case when json_valid(payload) and json_type(payload::json) = 'OBJECT' then payload::json end as j
  from ranked where rn = 1
)
select key, j->>'property' as property, try_cast(j->>'date' as date) as date, j->>'page' as page,
  nullif(regexp_extract(j->>'page', '^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?#]*([^?#]*)', 1), '') as page_path,
  j->>'query' as query,
  coalesce(try_cast(j->>'clicks' as bigint), 0) as clicks, coalesce(try_cast(j->>'impressions' as bigint), 0) as impressions,
  try_cast(j->>'position' as double) as position
from latest
"""

CONFORM_REFUNDS = r"""
with r as (
  select key, payload, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn
  from raw_log where source = 'shop' and entity = 'refunds'
), o as (
  select key, payload, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn
  from raw_log where source = 'shop' and entity = 'orders'
), refunds as (
  select key as refund_key, case when json_valid(payload) and json_type(payload::json) = 'OBJECT' then payload::json end as j
  from r where rn = 1
), orders as (
  select key as order_key, case when json_valid(payload) and json_type(payload::json) = 'OBJECT' then payload::json end as j
  from o where rn = 1
)
select refund_key, r.j->>'orderKey' as order_key, try_cast(r.j->>'amountCents' as double) / 100 as amount,
  r.j->>'status' as status,
  case when o.j->>'source' = 'wordpressImport' then 'legacy' else 'current' end as era,
  cast(timezone('America/New_York', coalesce(
    try_cast(regexp_replace(r.j->>'completedAt', '(\.\d{6})\d+', '\1') as timestamptz),
    try_cast(regexp_replace(r.j->>'createdAt', '(\.\d{6})\d+', '\1') as timestamptz))) as date) as business_date
from refunds r left join orders o on o.order_key = r.j->>'orderKey'
"""

PAYMENT_KEY_COVERAGE = r"""
with l as (""" + STAGE_LEDGER + r""")
select cast(year(created_at) as integer) as year, count(*) as charges,
  count(*) filter (where coalesce(checkout_session_key, order_number, woo_order_id, order_ref, adhoc_charge_key) is not null) as with_key,
  with_key / charges as rate, with_key / charges < 0.97 as failing
from l where source_object = 'charge' group by 1
"""

STAGE_ORDER_ITEMS = r"""
with ranked as (
  select *, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn
  from raw_log where source = 'shop' and entity = 'order_items'
), latest as (
  select key, updated_at, case when json_valid(payload) and json_type(payload::json) = 'OBJECT' then payload::json end as j
  from ranked where rn = 1
)
select key as order_item_key, j->>'orderKey' as order_key, lower(j->>'checkoutSessionKey') as checkout_session_key,
  j->>'itemType' as item_type, j->>'ticketKey' as ticket_key, j->>'giftCardKey' as gift_card_key, j->>'eventKey' as event_key,
  j->>'status' as status, try_cast(j->>'quantity' as bigint) as quantity,
  try_cast(j->>'unitPriceCents' as double) / 100 as unit_price, try_cast(j->>'lineTotalCents' as double) / 100 as line_total,
  try_cast(regexp_replace(j->>'createdAt', '(\.\d{6})\d+', '\1') as timestamptz) as created_at, updated_at
from latest
"""

STAGE_TICKETS = r"""
with ranked as (
  select *, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn
  from raw_log where source = 'shop' and entity = 'tickets'
), latest as (
  select key, updated_at, case when json_valid(payload) and json_type(payload::json) = 'OBJECT' then payload::json end as j
  from ranked where rn = 1
)
select key as ticket_key, j->>'orderKey' as order_key, j->>'orderItemKey' as order_item_key, j->>'eventKey' as event_key,
  j->>'status' as status, j->>'transferredFromTicketKey' as transferred_from_ticket_key,
  try_cast(regexp_replace(j->>'createdAt', '(\.\d{6})\d+', '\1') as timestamptz) as created_at, updated_at
from latest
"""

STAGE_REFUNDS = r"""
with ranked as (
  select *, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn
  from raw_log where source = 'shop' and entity = 'refunds'
), latest as (
  select key, updated_at, case when json_valid(payload) and json_type(payload::json) = 'OBJECT' then payload::json end as j
  from ranked where rn = 1
)
select key as refund_key, j->>'orderKey' as order_key, j->>'ticketKey' as ticket_key,
  try_cast(j->>'amountCents' as double) / 100 as amount, j->>'currency' as currency, j->>'reason' as reason,
  j->>'status' as status, j->>'stripeRefundId' as stripe_refund_id,
  try_cast(regexp_replace(j->>'createdAt', '(\.\d{6})\d+', '\1') as timestamptz) as created_at, try_cast(regexp_replace(j->>'completedAt', '(\.\d{6})\d+', '\1') as timestamptz) as completed_at, updated_at
from latest
"""

STAGE_VENUES = r"""
with ranked as (
  select *, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn
  from raw_log where source = 'shop' and entity = 'venues'
), latest as (
  select key, updated_at, case when json_valid(payload) and json_type(payload::json) = 'OBJECT' then payload::json end as j
  from ranked where rn = 1
)
select key as venue_key, j->>'name' as name, j->>'city' as city, j->>'state' as state, j->>'zip' as zip,
  try_cast(j->>'latitude' as double) as latitude, try_cast(j->>'longitude' as double) as longitude,
  j->>'metroKey' as metro_key, try_cast(j->>'capacity' as bigint) as capacity, j->>'timeZone' as time_zone,
  j->>'wordpressSourceId' as wordpress_source_id, try_cast(regexp_replace(j->>'createdAt', '(\.\d{6})\d+', '\1') as timestamptz) as created_at, updated_at
from latest
"""

STAGE_INSTRUCTORS = r"""
with ranked as (
  select *, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn
  from raw_log where source = 'shop' and entity = 'instructors'
), latest as (
  select key, updated_at, case when json_valid(payload) and json_type(payload::json) = 'OBJECT' then payload::json end as j
  from ranked where rn = 1
)
select key as instructor_key, j->>'name' as name, j->>'urlPath' as url_path, j->>'city' as city, j->>'state' as state,
  case when regexp_full_match(j->>'startDate', '\d{4}-\d{2}-\d{2}') then try_cast(j->>'startDate' as date) end as start_date,
  try_cast(j->>'noLongerTeaches' as boolean) as no_longer_teaches, j->>'wordpressSourceId' as wordpress_source_id,
  try_cast(regexp_replace(j->>'createdAt', '(\.\d{6})\d+', '\1') as timestamptz) as created_at, updated_at
from latest
"""

CHECK_PAYLOADS = r"""
with logs as (
  select source, entity, key, updated_at, payload, _loaded_at from raw_log
  union all
  select 'shop', 'metros', key, updated_at, payload, _loaded_at from metro_log
)
select 'email_in_payment' as rule, source, entity, key, updated_at, _loaded_at, 'error' as severity
from logs where source = 'payments' and contains(payload, '@')
union all
select 'not_object', source, entity, key, updated_at, _loaded_at, 'error'
from logs
where _loaded_at >= timestamptz '2026-10-29 00:00:00+00' and _loaded_at < timestamptz '2026-11-01 00:00:00+00'
  and (payload is null or not coalesce(json_valid(payload) and json_type(payload::json) = 'OBJECT', false))
"""

AUDIT_ORDER_PAYMENTS = r"""
with l as (""" + STAGE_LEDGER + r"""),
charges as (
  select charge_id, amount, fee,
    case when order_number is not null then 'num:' || order_number
         when woo_order_id is not null then 'woo-' || woo_order_id
         when order_ref is not null then 'woo-' || order_ref end as order_ref_key
  from l where source_object = 'charge'
), per_charge as (
  select order_ref_key, charge_id, sum(amount) as charged, sum(fee) as fees
  from charges where order_ref_key is not null group by 1, 2
), followers as (
  select charge_id,
    0 - sum(case when reporting_category in ('refund', 'refund_failure') then amount else 0 end) as refunded,
    sum(case when source_object = 'refund' then fee else 0 end) as refund_fees
  from l where source_object in ('refund', 'dispute') and charge_id is not null group by 1
)
select order_ref_key, count(distinct p.charge_id) as charges, sum(charged) as charged,
  coalesce(sum(refunded), 0) as refunded, sum(fees) as fees, coalesce(sum(refund_fees), 0) as refund_fees
from per_charge p left join followers f on f.charge_id = p.charge_id
group by 1
"""

LEGACY_CROSSWALK = r"""
with v as (
  select key, j from (
    select key, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn,
      case when json_valid(payload) and json_type(payload::json) = 'OBJECT' then payload::json end as j
    from raw_log where source = 'shop' and entity = 'venues') where rn = 1
), i as (
  select key, j from (
    select key, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn,
      case when json_valid(payload) and json_type(payload::json) = 'OBJECT' then payload::json end as j
    from raw_log where source = 'shop' and entity = 'instructors') where rn = 1
), e as (
  select key, j from (
    select key, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn,
      case when json_valid(payload) and json_type(payload::json) = 'OBJECT' then payload::json end as j
    from raw_log where source = 'shop' and entity = 'events') where rn = 1
),
cands as (
  select 'venue' as dimension, j->>'wordpressSourceId' as legacy_id, key, 0 as pref from v where j->>'wordpressSourceId' is not null
  union all
  select 'venue', cast(vid as varchar), 'woo-venue-' || cast(vid as varchar), 1
  from (select distinct venue.venue_id as vid from legacy_events where venue.venue_id is not null)
  where cast(vid as varchar) not in (select j->>'wordpressSourceId' from v where j->>'wordpressSourceId' is not null)
  union all
  select 'instructor', j->>'wordpressSourceId', key, 0 from i where j->>'wordpressSourceId' is not null
  union all
  select 'instructor', cast(oid as varchar), 'woo-org-' || cast(oid as varchar), 1
  from (select distinct organizer_id as oid from legacy_events where organizer_id is not null)
  where cast(oid as varchar) not in (select j->>'wordpressSourceId' from i where j->>'wordpressSourceId' is not null)
  union all
  select 'event', j->>'wordpressSourceId', key, 0 from e where j->>'wordpressSourceId' is not null
  union all
  select 'event', cast(id as varchar), 'woo-ev-' || cast(id as varchar), 1
  from (select id from legacy_events union select tribe_wooticket_for_event from legacy_products
        where tribe_wooticket_for_event is not null)
  where cast(id as varchar) not in (select j->>'wordpressSourceId' from e where j->>'wordpressSourceId' is not null)
)
select dimension, legacy_id, arg_min(key, (pref, key)) as key, count(*) as candidates
from cands group by dimension, legacy_id
"""

CONFORM_ORDER_ITEMS = r"""
with xw as (""" + LEGACY_CROSSWALK + r"""), it as (
  select key, j from (
    select key, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn,
      case when json_valid(payload) and json_type(payload::json) = 'OBJECT' then payload::json end as j
    from raw_log where source = 'shop' and entity = 'order_items') where rn = 1
)
select key as order_item_key, j->>'orderKey' as order_key, 'current' as era,
  case j->>'itemType' when 'ticket' then 'ticket' when 'giftCard' then 'gift_card' when 'other' then 'other' end as item_kind,
  j->>'eventKey' as event_key, try_cast(j->>'quantity' as bigint) as quantity,
  try_cast(j->>'unitPriceCents' as double) / 100 as unit_price, try_cast(j->>'lineTotalCents' as double) / 100 as line_total
from it
union all
select 'woo-li-' || cast(l.id as varchar), 'woo-' || cast(l.order_id as varchar), 'legacy',
  case when p.id is null then null when p.tribe_wooticket_for_event is not null then 'ticket'
       when lower(p.name) like '%gift card%' or lower(p.name) like '%gift certificate%' then 'gift_card' else 'materials' end,
  x.key, l.quantity, case when l.quantity is null or l.quantity = 0 then null else l.total / l.quantity end, l.total
from (select distinct id, order_id, product_id, quantity, total from legacy_lines) l
left join legacy_products p on p.id = l.product_id
left join xw x on x.dimension = 'event' and x.legacy_id = cast(p.tribe_wooticket_for_event as varchar)
"""

LOCALIZE_EVENTS = r"""
with e as (
  select key, j from (
    select key, row_number() over (partition by key order by updated_at desc, _loaded_at desc, payload desc nulls last) rn,
      case when json_valid(payload) and json_type(payload::json) = 'OBJECT' then payload::json end as j
    from raw_log where source = 'shop' and entity = 'events') where rn = 1
),
ev as (
  select key as event_key,
    case when regexp_full_match(j->>'eventDate', '\d{4}-\d{2}-\d{2}') then try_cast(j->>'eventDate' as date) end as d,
    j->>'startTime' as st, j->>'endTime' as et, j->>'timeZone' as tz,
    try_cast(j->>'startAtUtc' as timestamptz) as s_utc, try_cast(j->>'endAtUtc' as timestamptz) as e_utc
  from e
), z as (
  select ev.*, coalesce(n.name, 'America/New_York') as zone
  from ev left join (select name from pg_timezone_names()) n on n.name = ev.tz
), t as (
  select *,
    coalesce(try_strptime(case when regexp_full_match(st, '\d{2}:\d{2}') then st || ':00' else st end, '%H:%M:%S')::time, time '00:00:00') as st_t,
    coalesce(try_strptime(case when regexp_full_match(et, '\d{2}:\d{2}') then et || ':00' else et end, '%H:%M:%S')::time, time '00:00:00') as et_t
  from z
)
select event_key,
  coalesce(s_utc, case when d is not null then timezone(zone, d + st_t) end) as start_at,
  coalesce(e_utc, case when d is not null then timezone(zone, d + et_t) end) as end_at,
  case when s_utc is null and d is not null then zone end as zone_used
from t
"""

FLATTEN_WEB_EVENTS = r"""
with h as (
  select *,
    (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value as sid,
    (list_filter(event_params, lambda p: p.key = 'session_engaged'))[1].value as eng,
    (list_filter(event_params, lambda p: p.key = 'page_location'))[1].value.string_value as page_location,
    (list_filter(event_params, lambda p: p.key = 'source'))[1].value.string_value as s0,
    (list_filter(event_params, lambda p: p.key = 'medium'))[1].value.string_value as m0,
    (list_filter(event_params, lambda p: p.key = 'campaign'))[1].value.string_value as c0,
    (list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value as transaction_id
  from web_hits where regexp_full_match(shard, '\d{8}') and event_date >= '20250101'
)
select strptime(event_date, '%Y%m%d')::date as event_date, make_timestamp(event_timestamp) as event_timestamp, event_name,
  user_pseudo_id, coalesce(sid.int_value, try_cast(trim(sid.string_value) as bigint)) as ga_session_id, page_location,
  case when lower(trim(s0)) in ('', '(not set)') then null else s0 end as ep_source,
  case when lower(trim(m0)) in ('', '(not set)') then null else m0 end as ep_medium,
  case when lower(trim(c0)) in ('', '(not set)') then null else c0 end as ep_campaign,
  coalesce(eng.int_value, try_cast(trim(eng.string_value) as bigint)) as session_engaged, transaction_id,
  case when lower(trim(session_traffic_source_last_click.manual_campaign.source)) in ('', '(not set)') then null
       else session_traffic_source_last_click.manual_campaign.source end as lc_source,
  case when lower(trim(session_traffic_source_last_click.manual_campaign.medium)) in ('', '(not set)') then null
       else session_traffic_source_last_click.manual_campaign.medium end as lc_medium,
  case when lower(trim(session_traffic_source_last_click.manual_campaign.campaign_name)) in ('', '(not set)') then null
       else session_traffic_source_last_click.manual_campaign.campaign_name end as lc_campaign,
  session_traffic_source_last_click.google_ads_campaign.campaign_id as gads_campaign_id,
  session_traffic_source_last_click.google_ads_campaign.campaign_name as gads_campaign_name,
  collected_traffic_source.gclid as gclid, device.category as device_category,
  case when lower(trim(geo.country)) in ('', '(not set)') then null else geo.country end as country,
  case when lower(trim(geo.region)) in ('', '(not set)') then null else geo.region end as region,
  case when lower(trim(geo.city)) in ('', '(not set)') then null else geo.city end as city
from h
"""

RESOLVE_IDENTITY = r"""
with orders as (""" + STAGE_ORDERS + r"""),
ledger as (""" + STAGE_LEDGER + r"""),
matched as (""" + MATCH_PAYMENTS + r"""),
roots as (""" + TRANSFER_ROOTS + r"""),
lo as (
  select 'woo-' || cast(id as varchar) as order_key,
    case when trim(cast(customer_id as varchar)) in ('', '0') then null else cast(customer_id as varchar) end as account
  from (select distinct id, customer_id from (
    select *, row_number() over (partition by id order by date_updated_gmt desc) rn from legacy_orders) where rn = 1)
), charge_hash as (
  select m.order_key, arg_max(m.customer_hash, (l.created_at, l.txn_id)) as h
  from matched m join ledger l using (txn_id)
  where l.source_object = 'charge' and m.order_key is not null and m.customer_hash is not null
  group by 1
), imported as (
  select 'woo-' || wordpress_order_id as order_key, min(customer_hash) as h
  from orders where source = 'wordpressImport' and wordpress_order_id is not null and customer_hash is not null group by 1
), direct as (
  select order_key, 'current' as source_system, customer_hash as dh,
    case when customer_hash is not null then 'cms' end as ds, null::varchar as account
  from orders
  union all
  select lo.order_key, 'legacy', coalesce(c.h, i.h),
    case when c.h is not null then 'stripe' when i.h is not null then 'cms_import' end, lo.account
  from lo left join charge_hash c using (order_key) left join imported i using (order_key)
), prop as (
  select account, arg_min(dh, (-n, dh)) as ph from (
    select account, dh, count(*) as n from direct where account is not null and dh is not null group by 1, 2) group by 1
), resolved as (
  select order_key, source_system,
    coalesce(dh, ph, case when account is not null then 'woo-cust-' || substr(sha256('woo-customer:' || account), 1, 32) end) as h,
    case when dh is not null then ds when ph is not null then 'woo_propagated' when account is not null then 'woo_surrogate'
         else 'unresolved' end as src
  from direct left join prop using (account)
)
select r.order_key, r.source_system,
  case when t.order_key is null then r.h when root.src = 'unresolved' then null else root.h end as customer_hash,
  case when t.order_key is null then r.src when root.src = 'unresolved' then 'unresolved' else 'transfer_parent' end as identity_source
from resolved r
left join (select order_key, root_order_key from roots where root_order_key is not null) t on t.order_key = r.order_key
left join resolved root on root.order_key = t.root_order_key
"""

CONFORM_VENUES = r"""
with v as (""" + STAGE_VENUES + r"""),
m as (""" + STAGE_METROS + r"""),
leg as (
  select venue.venue_id as vid, arg_min(venue, id) as ven
  from legacy_events where venue is not null and venue.venue_id is not null group by 1
), allv as (
  select venue_key, name, city, state, zip, latitude, longitude, metro_key as assigned_metro_key, capacity, time_zone,
    wordpress_source_id, 'cms' as venue_source
  from v
  union all
  select 'woo-venue-' || cast(vid as varchar), ven.name, ven.city, ven.state, ven.zip_code,
    try_cast(nullif(trim(ven.latitude), '') as double), try_cast(nullif(trim(ven.longitude), '') as double),
    null, null, null, cast(vid as varchar), 'woo_archive'
  from leg where cast(vid as varchar) not in (select wordpress_source_id from v where wordpress_source_id is not null)
), d as (
  select a.venue_key, m.metro_key,
    2 * 3958.8 * asin(least(1, sqrt(pow(sin(radians(m.center_latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(m.center_latitude)) * pow(sin(radians(m.center_longitude - a.longitude) / 2), 2)))) as dist,
    m.radius_miles
  from allv a cross join m
  where a.latitude is not null and a.longitude is not null and m.center_latitude is not null
), near as (
  select venue_key, arg_min(metro_key, (dist, metro_key)) as near_metro from d where dist <= radius_miles group by 1
)
select allv.*, coalesce(assigned_metro_key, near_metro) as metro_key
from allv left join near using (venue_key)
"""

CHANNEL_ROLLUP = r"""
with c as (""" + CLASSIFY_SESSIONS + r"""),
b as (""" + BRIDGE_ORDERS + r"""),
ch as (select unnest(['Paid Search', 'Paid Social', 'Organic Social', 'Organic Search', 'Email', 'Direct', 'Referral', 'Other']) as channel),
s as (
  select channel, count(distinct session_key) as sessions from c
  where session_date between date '2026-10-04' and date '2026-10-31' group by 1
), o as (
  select c.channel, count(distinct b.order_key) as orders
  from b join c using (session_key)
  where cast(timezone('America/New_York', b.purchased_at::timestamptz) as date) between date '2026-10-04' and date '2026-10-31'
  group by 1
)
select ch.channel, coalesce(sessions, 0) as sessions, coalesce(orders, 0) as orders,
  case when coalesce(sessions, 0) > 0 then coalesce(orders, 0) / sessions end as cvr
from ch left join s using (channel) left join o using (channel)
"""

TOP_LANDING_PAGES = r"""
with c as (""" + CLASSIFY_SESSIONS + r"""),
b as (""" + BRIDGE_ORDERS + r"""),
items as (""" + CONFORM_ORDER_ITEMS + r"""),
tb as (select * from b where order_key in (select order_key from items where item_kind = 'ticket')),
g as (
  select landing_path, count(distinct c.session_key) as sessions, count(distinct tb.order_key) as ticket_orders
  from c left join tb using (session_key)
  where session_date between date '2026-10-04' and date '2026-10-31'
  group by 1
)
select cast(row_number() over (order by sessions desc, landing_path asc nulls last) as integer) as rank, landing_path, sessions, ticket_orders
from g order by sessions desc, landing_path asc nulls last limit 10
"""

BOOKABLE_INVENTORY = r"""
with ev as (""" + STAGE_EVENTS + r"""),
t as (""" + STAGE_TICKETS + r"""),
vn as (""" + CONFORM_VENUES + r"""),
live as (select event_key, count(*) as n from t where status in ('Active', 'Paid', 'Used') group by 1)
select e.event_key, e.venue_key, vn.latitude as lat, vn.longitude as lng, vn.city, vn.state
from ev e join vn on vn.venue_key = e.venue_key
left join live using (event_key)
where e.status = 'publish' and e.event_date >= date '2026-11-01'
  and vn.latitude is not null and vn.longitude is not null
  and not coalesce(e.capacity > 0 and coalesce(live.n, 0) >= e.capacity, false)
"""

CIRCLE_COVERAGE = r"""
with inv as (""" + BOOKABLE_INVENTORY + r"""),
c as (
  select target_id, kind, lat as clat, lng as clng, miles from geo_targets
  where run_at = (select max(run_at) from geo_targets) and status = 'ENABLED'
), pairs as (
  select c.target_id, inv.event_key, inv.city
  from c cross join inv
  where 2 * 3958.8 * asin(least(1, sqrt(pow(sin(radians(inv.lat - c.clat) / 2), 2)
      + cos(radians(c.clat)) * cos(radians(inv.lat)) * pow(sin(radians(inv.lng - c.clng) / 2), 2)))) <= c.miles
), cities as (
  select target_id, arg_min(city, (-n, city)) as top_city
  from (select target_id, city, count(*) as n from pairs where city is not null group by 1, 2) group by 1
), outside as (
  select * from inv where event_key not in (select event_key from pairs)
)
select c.target_id, c.kind, (select count(*) from pairs p where p.target_id = c.target_id) as points, ci.top_city
from c left join cities ci using (target_id)
union all
select null, 'uncovered', (select count(*) from outside),
  (select arg_min(city, (-n, city)) from (select city, count(*) as n from outside where city is not null group by 1))
"""

CHECK_CONSTRAINTS = r"""
with o as (""" + STAGE_ORDERS + r"""),
i as (""" + STAGE_ORDER_ITEMS + r"""),
t as (""" + STAGE_TICKETS + r"""),
r as (""" + STAGE_REFUNDS + r"""),
e as (""" + STAGE_EVENTS + r""")
select 'unique' as rule, 'stage_orders' as table_name, 'order_key' as column_name, order_key as key_value,
  cast(count(*) as varchar) as bad_value, 'error' as severity from o group by order_key having count(*) > 1
union all select 'unique', 'stage_order_items', 'order_item_key', order_item_key, cast(count(*) as varchar), 'error' from i group by 4 having count(*) > 1
union all select 'unique', 'stage_tickets', 'ticket_key', ticket_key, cast(count(*) as varchar), 'error' from t group by 4 having count(*) > 1
union all select 'unique', 'stage_refunds', 'refund_key', refund_key, cast(count(*) as varchar), 'error' from r group by 4 having count(*) > 1
union all select 'not_null', 'stage_order_items', 'order_key', order_item_key, null, 'error' from i where order_key is null
union all select 'not_null', 'stage_tickets', 'order_key', ticket_key, null, 'error' from t where order_key is null
union all select 'not_null', 'stage_refunds', 'order_key', refund_key, null, 'error' from r where order_key is null
union all select 'accepted', 'stage_orders', 'status', order_key, status, 'error' from o
  where status is null or status not in ('Pending', 'Paid', 'Abandoned', 'Failed', 'Refunded', 'Partial Refund', 'On Hold', 'Draft', 'Cancelled')
union all select 'accepted', 'stage_orders', 'source', order_key, source, 'error' from o
  where source is null or source not in ('webapp', 'wordpressImport')
union all select 'accepted', 'stage_order_items', 'item_type', order_item_key, item_type, 'error' from i
  where item_type is null or item_type not in ('ticket', 'giftCard', 'other')
union all select 'accepted', 'stage_tickets', 'status', ticket_key, status, 'error' from t
  where status is null or status not in ('Held', 'Pending', 'Paid', 'Active', 'Used', 'Transferred', 'Expired', 'Failed', 'Refunded', 'Cancelled')
union all select 'accepted', 'stage_refunds', 'status', refund_key, status, 'error' from r
  where status is null or status not in ('Pending', 'Succeeded', 'Failed')
union all select 'relationship', 'stage_order_items', 'order_key', order_item_key, order_key, 'warn' from i
  where order_key is not null and order_key not in (select order_key from o)
union all select 'relationship', 'stage_tickets', 'order_key', ticket_key, order_key, 'warn' from t
  where order_key is not null and order_key not in (select order_key from o)
union all select 'relationship', 'stage_refunds', 'order_key', refund_key, order_key, 'warn' from r
  where order_key is not null and order_key not in (select order_key from o)
union all select 'relationship', 'stage_tickets', 'event_key', ticket_key, event_key, 'warn' from t
  where event_key is not null and event_key not in (select event_key from e)
"""

SEARCH_CONSISTENCY_AUDIT = r"""
with tot as (""" + SEARCH_TOTALS_DAILY + r"""),
pg as (""" + SEARCH_PAGE_DAILY + r"""),
q as (""" + STAGE_SEARCH_PAGE_QUERY + r"""),
t28 as (select property, sum(clicks) as c from tot where date between date '2026-10-02' and date '2026-10-29' group by 1),
p28 as (select property, sum(clicks) as c from pg where date between date '2026-10-02' and date '2026-10-29' group by 1),
pv as (
  select coalesce(p28.property, t28.property) as property, coalesce(p28.c, 0) as l, coalesce(t28.c, 0) as r
  from p28 full outer join t28 on p28.property = t28.property
)
select 'page_vs_totals' as check_name, property, null::date as date, cast(l as bigint) as left_clicks, cast(r as bigint) as right_clicks
from pv where (r = 0 and l != 0) or (r != 0 and abs(l - r) > 0.1 * r)
union all
select 'query_above_totals', q.property, q.date, cast(sum(q.clicks) as bigint),
  cast(coalesce(max(td.c), 0) as bigint)
from q left join (select property, date, sum(clicks) as c from tot group by 1, 2) td on td.property = q.property and td.date = q.date
group by q.property, q.date having sum(q.clicks) > coalesce(max(td.c), 0)
"""

DEDUPE_PURCHASES = r"""
with c as (""" + CLASSIFY_SESSIONS + r"""),
r as (""" + REPAIR_ATTRIBUTION + r"""),
sess as (select c.session_key, c.session_date, c.channel, r.source from c join r using (session_key)),
counts as (
  select session_date, channel, count(*) as sessions from sess where source != 'accounts.google.com' group by 1, 2
), hits as (
  select user_pseudo_id || '.' || cast(coalesce(sid.int_value, try_cast(trim(sid.string_value) as bigint)) as varchar) as hk,
    coalesce(tid_param, ecommerce.transaction_id) as tid,
    coalesce(v.double_value, cast(v.int_value as double), try_cast(trim(v.string_value) as double), 0) as value
  from (
    select *, (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value as sid,
      (list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value as tid_param,
      (list_filter(event_params, lambda p: p.key = 'value'))[1].value as v
    from web_hits
    where event_name = 'purchase' and regexp_full_match(shard, '\d{8}') and event_date >= '20250101'
      and user_pseudo_id is not null)
  where coalesce(sid.int_value, try_cast(trim(sid.string_value) as bigint)) is not null
), p as (
  select s.session_date, s.channel, h.tid, sum(h.value) / count(*) as rev
  from hits h join sess s on s.session_key = h.hk
  where h.tid is not null and lower(trim(h.tid)) not in ('', '(not set)')
  group by 1, 2, 3
), pa as (select session_date, channel, count(*) as purchases, sum(rev) as revenue from p group by 1, 2)
select coalesce(counts.session_date, pa.session_date) as session_date, coalesce(counts.channel, pa.channel) as channel,
  coalesce(sessions, 0) as sessions, coalesce(purchases, 0) as purchases, coalesce(revenue, 0) as revenue
from counts full outer join pa on counts.session_date = pa.session_date and counts.channel = pa.channel
"""

CHECK_FRESHNESS = r"""
with n as (
  select 'orders' as check_name, (select max(_loaded_at) from raw_log where source = 'shop' and entity = 'orders') as newest, 1 as limit_days
  union all
  select 'search', (select max(_loaded_at) from raw_log where source = 'search'), 2
  union all
  select 'sessions', (select make_timestamp(max(event_timestamp))::timestamptz from web_hits
    where regexp_full_match(shard, '\d{8}')
      and coalesce((list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value,
                   try_cast(trim((list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.string_value) as bigint)) is not null), 3
)
select check_name, newest,
  cast(trunc((epoch_us(timestamptz '2026-11-01 00:00:00+00') - epoch_us(newest)) / 3600000000) as bigint) as age_hours,
  limit_days,
  newest is null or epoch_us(timestamptz '2026-11-01 00:00:00+00') - epoch_us(newest) > limit_days * 86400000000 as stale
from n
"""

PLAN_RADII = r"""
with inv as (""" + BOOKABLE_INVENTORY + r"""),
t as (select * from geo_targets where run_at = (select max(run_at) from geo_targets)),
dist as (
  select t.target_id, inv.event_key,
    2 * 3958.8 * asin(least(1, sqrt(pow(sin(radians(inv.lat - t.lat) / 2), 2)
      + cos(radians(t.lat)) * cos(radians(inv.lat)) * pow(sin(radians(inv.lng - t.lng) / 2), 2)))) as d
  from t cross join inv
), inside as (
  select t.target_id, count(dist.event_key) as n
  from t left join dist on dist.target_id = t.target_id and dist.d <= t.miles group by 1
), em as (select lat as mlat, lng as mlng, miles as mmiles from t where kind = 'metro' and status = 'ENABLED'),
radii as (
  select r.target_id, r.kind, r.miles, r.lat, r.lng,
    min(2 * 3958.8 * asin(least(1, sqrt(pow(sin(radians(em.mlat - r.lat) / 2), 2)
      + cos(radians(r.lat)) * cos(radians(em.mlat)) * pow(sin(radians(em.mlng - r.lng) / 2), 2)))) - em.mmiles) as gap,
    bool_or(2 * 3958.8 * asin(least(1, sqrt(pow(sin(radians(em.mlat - r.lat) / 2), 2)
      + cos(radians(r.lat)) * cos(radians(em.mlat)) * pow(sin(radians(em.mlng - r.lng) / 2), 2)))) <= em.mmiles) as in_metro
  from t r left join em on true
  where r.kind = 'radius' and r.status = 'ENABLED'
  group by 1, 2, 3, 4, 5
), shrunk as (
  select *, case when gap is null or gap >= miles then miles else greatest(10, round(gap, 1)) end as nm from radii
), held as (
  select s.target_id, count(inv.event_key) as h
  from shrunk s left join inv on 2 * 3958.8 * asin(least(1, sqrt(pow(sin(radians(inv.lat - s.lat) / 2), 2)
      + cos(radians(s.lat)) * cos(radians(inv.lat)) * pow(sin(radians(inv.lng - s.lng) / 2), 2)))) <= s.nm
  group by 1
), rplan as (
  select s.target_id, s.kind,
    case when coalesce(in_metro, false) then 'remove' when h = 0 then 'remove' when miles - nm > 0.5 then 'trim' else 'keep' end as action,
    miles as old_miles, nm
  from shrunk s join held using (target_id)
)
select target_id, kind, action, old_miles, case when action = 'remove' then null else nm end as new_miles from rplan
union all
select t.target_id, t.kind,
  case when t.kind = 'metro' and t.status = 'ENABLED' and i.n = 0 then 'pause'
       when t.kind = 'metro' and t.status = 'PAUSED' and coalesce(t.sync_paused, false) and i.n > 0 then 'enable'
       else 'keep' end,
  t.miles, t.miles
from t join inside i using (target_id)
where not (t.kind = 'radius' and t.status = 'ENABLED')
"""

INGEST_SPEND_CSV = r"""
with l as (
  select file_name, generation, line_number,
    list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),'),
      lambda f: trim(case when starts_with(f, '"') then replace(f[2:-3], '""', '"') else f[1:-2] end)) as f
  from spend_csv_lines
), h as (
  select file_name, generation, list_transform(f, lambda x: case lower(trim(replace(x, chr(65279), '')))
      when 'day' then 'date' when 'date' then 'date' when 'reporting starts' then 'date'
      when 'campaign name' then 'campaign_name' when 'campaign' then 'campaign_name'
      when 'amount spent (usd)' then 'spend' when 'amount spent' then 'spend' when 'spend' then 'spend'
      when 'spend (usd)' then 'spend' when 'impressions' then 'impressions' when 'link clicks' then 'clicks'
      when 'clicks (all)' then 'clicks' when 'pin clicks' then 'clicks' when 'clicks' then 'clicks' end) as c
  from l where line_number = 1
), d as (
  select l.file_name, l.generation, l.line_number,
    l.f[list_position(h.c, 'date')] as dt, l.f[list_position(h.c, 'campaign_name')] as cn,
    l.f[list_position(h.c, 'spend')] as sp, l.f[list_position(h.c, 'impressions')] as im, l.f[list_position(h.c, 'clicks')] as cl,
    list_position(h.c, 'date') is null or list_position(h.c, 'campaign_name') is null or list_position(h.c, 'spend') is null
      or list_position(h.c, 'impressions') is null or list_position(h.c, 'clicks') is null as missing
  from l join h using (file_name, generation) where l.line_number > 1
), typed as (
  select *,
    case when regexp_full_match(dt, '\d{4}-\d{1,2}-\d{1,2}') then try_strptime(dt, '%Y-%m-%d')::date
         when regexp_full_match(dt, '\d{1,2}/\d{1,2}/\d{4}') then try_strptime(dt, '%m/%d/%Y')::date
         when regexp_full_match(dt, '\d{4}/\d{1,2}/\d{1,2}') then try_strptime(dt, '%Y/%m/%d')::date end as date,
    case when sp is null or sp = '' then 0.0 when regexp_full_match(sp, '-?\$?-?(\d{1,3}(,\d{3})+|\d+)(\.\d+)?')
         then cast(replace(replace(sp, '$', ''), ',', '') as double) end as spend,
    case when im is null or im = '' then 0.0 when regexp_full_match(im, '-?\$?-?(\d{1,3}(,\d{3})+|\d+)(\.\d+)?')
         then cast(replace(replace(im, '$', ''), ',', '') as double) end as impressions,
    case when cl is null or cl = '' then 0.0 when regexp_full_match(cl, '-?\$?-?(\d{1,3}(,\d{3})+|\d+)(\.\d+)?')
         then cast(replace(replace(cl, '$', ''), ',', '') as double) end as clicks
  from d
), bad_files as (
  select distinct file_name, generation from typed
  where missing or (coalesce(cn, '') != '' and (date is null or spend is null or impressions is null or clicks is null))
  union
  select file_name, generation from (select distinct file_name, generation from spend_csv_lines)
  where (file_name, generation) not in (select (file_name, generation) from h)
)
select nullif(regexp_extract(file_name, '(?:^|/)(meta|pinterest)(?:/|$)', 1), '') as platform,
  sha1(nullif(regexp_extract(file_name, '(?:^|/)(meta|pinterest)(?:/|$)', 1), '') || '|' || strftime(date, '%Y-%m-%d') || '|' || cn) as key,
  date, cn as campaign_name, spend, cast(impressions as bigint) as impressions, cast(clicks as bigint) as clicks, file_name,
  make_timestamp(generation) as updated_at
from typed
where coalesce(cn, '') != '' and (file_name, generation) not in (select (file_name, generation) from bad_files)
"""

SPEND_FILE_REPORT = INGEST_SPEND_CSV.split("), bad_files as (")[0] + r"""),
files as (select distinct file_name, generation from spend_csv_lines),
per as (
  select file_name, generation,
    count(*) filter (where coalesce(cn, '') != '') as data_rows,
    count(*) filter (where coalesce(cn, '') = '') as skipped_rows,
    arg_min(line_number, line_number) filter (where coalesce(cn, '') != '' and (date is null or spend is null or impressions is null or clicks is null)) as err_line,
    arg_min(case when date is null then dt when spend is null then sp when impressions is null then im else cl end, line_number)
      filter (where coalesce(cn, '') != '' and (date is null or spend is null or impressions is null or clicks is null)) as err_value,
    bool_or(missing) as any_missing
  from typed group by 1, 2
), hd as (
  select file_name, generation,
    list_position(c, 'date') is null or list_position(c, 'campaign_name') is null or list_position(c, 'spend') is null
      or list_position(c, 'impressions') is null or list_position(c, 'clicks') is null as missing
  from h
)
select f.file_name, f.generation, nullif(regexp_extract(f.file_name, '(?:^|/)(meta|pinterest)(?:/|$)', 1), '') as platform,
  case when coalesce(hd.missing, true) or p.err_line is not null then 'rejected' else 'accepted' end as status,
  coalesce(p.data_rows, 0) as data_rows, coalesce(p.skipped_rows, 0) as skipped_rows,
  cast(case when coalesce(hd.missing, true) then 1 else p.err_line end as integer) as error_line,
  case when coalesce(hd.missing, true) then null else p.err_value end as error_value
from files f left join hd using (file_name, generation) left join per p using (file_name, generation)
"""

UNIFY_SPEND = r"""
with csv as (""" + INGEST_SPEND_CSV.replace("make_timestamp(generation) as updated_at", "make_timestamp(generation) as updated_at, line_number") + r"""),
latest as (
  select * from (select *, row_number() over (partition by key order by updated_at desc, line_number desc) rn from csv) where rn = 1
), names as (
  select campaign_id, arg_max(campaign_name, (_data_date, campaign_name)) as campaign_name from ad_stats group by 1
), g as (
  select segments_date as date, 'google' as platform, cast(a.campaign_id as varchar) as campaign_id, n.campaign_name,
    sum(metrics_cost_micros) / 1000000.0 as spend, sum(metrics_impressions) as impressions, sum(metrics_clicks) as clicks
  from ad_stats a join names n using (campaign_id)
  where n.campaign_name is not null
  group by 1, 2, 3, 4
)
select date, platform, campaign_id, campaign_name, spend, cast(impressions as bigint) as impressions, cast(clicks as bigint) as clicks from g
union all
select date, platform, null, min(campaign_name), sum(spend), cast(sum(impressions) as bigint), cast(sum(clicks) as bigint)
from latest group by date, platform, lower(trim(campaign_name))
"""

MAP_CAMPAIGNS = r"""
with u as (""" + UNIFY_SPEND + r"""),
m as (""" + STAGE_METROS + r"""),
best as (
  select campaign_name, arg_min(metro_slug, (-length(campaign_name_pattern), campaign_name_pattern)) as metro_slug
  from (select distinct campaign_name from u where campaign_name is not null) n
  join campaign_prefixes p on starts_with(n.campaign_name, p.campaign_name_pattern)
  group by 1
), slugs as (select slug, min(metro_key) as metro_key from m where slug is not null group by 1)
select u.date, u.platform, u.campaign_id, u.campaign_name, u.spend, b.metro_slug, s.metro_key
from u left join best b on b.campaign_name = u.campaign_name left join slugs s on s.slug = b.metro_slug
"""

DAILY_SERIES = r"""
with s as (""" + SESSIONIZE + r"""),
b as (""" + BRIDGE_ORDERS + r"""),
u as (""" + UNIFY_SPEND + r"""),
days as (select cast(unnest(generate_series(date '2026-10-04', date '2026-10-31', interval 1 day)) as date) as date)
select d.date,
  (select count(*) from s where s.session_date = d.date) as sessions,
  (select count(*) from b where cast(timezone('America/New_York', b.purchased_at::timestamptz) as date) = d.date) as orders,
  coalesce((select sum(spend) from u where u.date = d.date), 0) as spend,
  coalesce((select sum(clicks) from u where u.date = d.date), 0) as ad_clicks
from days d
"""

SPEND_CONSERVATION_AUDIT = r"""
with u as (""" + UNIFY_SPEND + r"""),
csv as (""" + INGEST_SPEND_CSV.replace("make_timestamp(generation) as updated_at", "make_timestamp(generation) as updated_at, line_number") + r"""),
latest as (
  select * from (select *, row_number() over (partition by key order by updated_at desc, line_number desc) rn from csv) where rn = 1
), l as (select platform, date, sum(spend) as s from u group by 1, 2),
r as (
  select 'google' as platform, segments_date as date, sum(metrics_cost_micros) / 1000000.0 as s
  from ad_stats where campaign_id in (select campaign_id from ad_stats where campaign_name is not null) group by 1, 2
  union all
  select platform, date, sum(spend) from latest group by 1, 2
)
select coalesce(l.platform, r.platform) as platform, coalesce(l.date, r.date) as date,
  coalesce(l.s, 0) as left_spend, coalesce(r.s, 0) as right_spend
from l full outer join r on l.platform = r.platform and l.date = r.date
where abs(coalesce(l.s, 0) - coalesce(r.s, 0)) > 0.01
"""

ORACLES: dict[str, str] = {
    "latest_versions": LATEST_VERSIONS,
    "stage_legacy_lines": STAGE_LEGACY_LINES,
    "stage_legacy_products": STAGE_LEGACY_PRODUCTS,
    "nearest_metro_zips": NEAREST_METRO_ZIPS,
    "stage_legacy_orders": STAGE_LEGACY_ORDERS,
    "stage_legacy_events": STAGE_LEGACY_EVENTS,
    "stage_orders": STAGE_ORDERS,
    "search_totals_daily": SEARCH_TOTALS_DAILY,
    "top_search_terms": TOP_SEARCH_TERMS,
    "bridge_orders": BRIDGE_ORDERS,
    "promotion_streaks": PROMOTION_STREAKS,
    "sessionize": SESSIONIZE,
    "conform_tickets": CONFORM_TICKETS,
    "conform_instructors": CONFORM_INSTRUCTORS,
    "campaign_pacing": CAMPAIGN_PACING,
    "transfer_roots": TRANSFER_ROOTS,
    "repair_attribution": REPAIR_ATTRIBUTION,
    "hold_seats": HOLD_SEATS,
    "stage_ledger": STAGE_LEDGER,
    "match_payments": MATCH_PAYMENTS,
    "stage_events": STAGE_EVENTS,
    "stage_metros": STAGE_METROS,
    "search_page_daily": SEARCH_PAGE_DAILY,
    "stage_search_page_query": STAGE_SEARCH_PAGE_QUERY,
    "conform_refunds": CONFORM_REFUNDS,
    "payment_key_coverage": PAYMENT_KEY_COVERAGE,
    "stage_order_items": STAGE_ORDER_ITEMS,
    "stage_tickets": STAGE_TICKETS,
    "stage_refunds": STAGE_REFUNDS,
    "stage_venues": STAGE_VENUES,
    "stage_instructors": STAGE_INSTRUCTORS,
    "check_payloads": CHECK_PAYLOADS,
    "audit_order_payments": AUDIT_ORDER_PAYMENTS,
    "legacy_crosswalk": LEGACY_CROSSWALK,
    "conform_order_items": CONFORM_ORDER_ITEMS,
    "localize_events": LOCALIZE_EVENTS,
    "flatten_web_events": FLATTEN_WEB_EVENTS,
    "resolve_identity": RESOLVE_IDENTITY,
    "conform_venues": CONFORM_VENUES,
    "channel_rollup": CHANNEL_ROLLUP,
    "top_landing_pages": TOP_LANDING_PAGES,
    "bookable_inventory": BOOKABLE_INVENTORY,
    "circle_coverage": CIRCLE_COVERAGE,
    "check_constraints": CHECK_CONSTRAINTS,
    "search_consistency_audit": SEARCH_CONSISTENCY_AUDIT,
    "dedupe_purchases": DEDUPE_PURCHASES,
    "check_freshness": CHECK_FRESHNESS,
    "plan_radii": PLAN_RADII,
    "ingest_spend_csv": INGEST_SPEND_CSV,
    "spend_file_report": SPEND_FILE_REPORT,
    "unify_spend": UNIFY_SPEND,
    "map_campaigns": MAP_CAMPAIGNS,
    "daily_series": DAILY_SERIES,
    "spend_conservation_audit": SPEND_CONSERVATION_AUDIT,
}

# Oracles stating only some columns of a query (tests compare those columns).
PARTIAL_ORACLES: dict[str, str] = {
    "classify_sessions": CLASSIFY_SESSIONS,
}
