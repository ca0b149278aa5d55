"""Plain SQL statements of some jobs, for checking them on another engine.

Each constant states what one job returns over the raw input tables
(registered as views under their table names), in DuckDB's dialect.  They
follow the job definitions directly, with no shared code with the Spark jobs.
"""

_DDATE = r"cast(try_strptime(regexp_extract({c}, '_(\d{{8}})\.[^._]*$', 1), '%d%m%Y') as date)"


def _ddate(c: str) -> str:
    return _DDATE.format(c=c)


_STRICT = (
    r"case when regexp_full_match(trim(transaction_date), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') "
    r"then try_strptime(trim(transaction_date), '%Y-%m-%d %H:%M:%S') end"
)
_DOTTED = (
    r"case when regexp_full_match(trim(transaction_date), '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}') "
    r"then try_strptime(trim(transaction_date), '%d.%m.%Y %H:%M') end"
)
_AMOUNT = (
    r"case when regexp_full_match(amount, '[0-9]+(,[0-9]{1,2})?') "
    r"then try_cast(replace(amount, ',', '.') as decimal(18,2)) end"
)

# every delivered row with its parsed values
_VALIDATED = f"""
v as (
  select transaction_id, file_name, {_STRICT} as trans_date, {_AMOUNT} as amt,
         rtrim(card_num) as card_num, oper_type, oper_result, terminal, {_ddate('file_name')} as d
  from tx_delivery),
g as (
  select * from v
  where trans_date is not null and amt is not null and card_num is not null and terminal is not null)
"""

# the transaction fact: an id is stored by its earliest file, smallest amount
_FACT = _VALIDATED + """,
fact as (
  select transaction_id as trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, d as load_date
  from (select *, row_number() over (partition by transaction_id
          order by d, amt, trans_date, card_num, oper_type, oper_result, terminal) as rn from g)
  where rn = 1)
"""

# delivery dates with all three kinds of file
_DAYS = f"""
files as (
  select distinct file_name, regexp_extract(file_name, '^(.*)_\\d{{8}}\\.', 1) as kind,
         {_ddate('file_name')} as delivery_date
  from (select file_name from tx_delivery union all select file_name from terminal_delivery
        union all select file_name from blacklist_delivery)),
days as (
  select delivery_date as report_dt from files
  where kind in ('transactions', 'terminals', 'passport_blacklist')
  group by 1 having count(distinct kind) = 3)
"""

PARSE_DATES = f"""
select transaction_id, file_name, transaction_date,
       coalesce(s, d2) as trans_ts, coalesce(s is not null, false) as strict_ok, dd as delivery_date
from (select *, {_STRICT} as s, {_DOTTED} as d2, {_ddate('file_name')} as dd from tx_delivery)
"""

PARSE_DECIMAL_COMMA = f"""
select transaction_id, file_name, amount, amt, amt is not null as ok
from (select *, {_AMOUNT} as amt from tx_delivery)
"""

DELIVERY_QUARANTINE = "with " + _VALIDATED + """
select transaction_id, file_name,
       case when trans_date is null then 'date' when amt is null then 'amount'
            when card_num is null then 'card' else 'terminal' end as reason
from v
where trans_date is null or amt is null or card_num is null or terminal is null
"""

TRANSACTIONS_FILE_LOAD = "with " + _FACT + "select * from fact"

FACT_INSERT_NEW_OBSERVED = "with " + _VALIDATED + """
select transaction_id as trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, d as load_date
from (select *, min(d) over (partition by transaction_id) as first_d from g)
where d = first_d
"""

_BLACKLIST = f"""
b as (select passport_num, entry_dt, {_ddate('file_name')} as d from blacklist_delivery),
firsts as (select passport_num, min(d) as load_date from b group by 1)
"""

BLACKLIST_FILE_LOAD = "with " + _BLACKLIST + """
select f.passport_num, min(b.entry_dt) as entry_dt, f.load_date
from firsts f join b on b.passport_num = f.passport_num and b.d = f.load_date
group by f.passport_num, f.load_date
"""

BLACKLIST_INSERT_NEW_OBSERVED = "with " + _BLACKLIST + """
select b.passport_num, b.entry_dt, b.d as load_date
from b join firsts f on b.passport_num = f.passport_num and b.d = f.load_date
"""

FILTER_SUCCESS = "with " + _FACT + """
select * from fact where oper_result = 'SUCCESS' and oper_type in ('PAYMENT', 'WITHDRAW')
"""

LATE_ARRIVALS = "with " + _FACT + """
select trans_id, card_num, trans_date, load_date, cast(load_date - cast(trans_date as date) as int) as days_late
from fact where trans_date < cast(load_date as timestamp)
"""

DAY_WINDOW = "with " + _FACT + "," + _DAYS + """
select d.report_dt, f.trans_id, f.trans_date, f.trans_date < cast(d.report_dt + 1 as timestamp) as half_open
from fact f join days d
  on f.trans_date >= cast(d.report_dt as timestamp) and f.trans_date <= cast(d.report_dt + 1 as timestamp)
"""

LAG_AMOUNT = "with " + _FACT + """
select trans_id, card_num, trans_date, amt,
       lag(amt) over (partition by card_num order by trans_date, trans_id) as last_amt
from fact where oper_type in ('PAYMENT', 'WITHDRAW')
"""

BAND_JOIN_20M = "with " + _FACT + """
select a.card_num, a.trans_id as anchor_id, a.trans_date as min0, p.trans_id, p.trans_date, p.oper_result
from fact a join fact p
  on p.card_num = a.card_num
 and p.trans_date between a.trans_date - interval 20 minute and a.trans_date
where a.oper_result = 'SUCCESS' and a.oper_type in ('PAYMENT', 'WITHDRAW')
  and p.oper_type in ('PAYMENT', 'WITHDRAW')
"""

PROBE_CANDIDATES = "with " + _FACT + """
select a.trans_id as anchor_id, a.card_num, a.trans_date as min0, count(*) as rejects
from fact a join fact p
  on p.card_num = a.card_num
 and p.trans_date between a.trans_date - interval 20 minute and a.trans_date
where a.oper_result = 'SUCCESS' and a.oper_type in ('PAYMENT', 'WITHDRAW')
  and p.oper_type in ('PAYMENT', 'WITHDRAW') and p.oper_result = 'REJECT'
group by 1, 2, 3 having count(*) > 2
"""

REDELIVERED_CONFLICTS = "with " + _FACT + """
select f.trans_id, f.amt as loaded_amt, f.load_date, g.file_name as later_file, min(g.amt) as later_amt
from fact f join g on g.transaction_id = f.trans_id and g.d > f.load_date and g.amt <> f.amt
group by 1, 2, 3, 4
"""

DELIVERY_QUALITY_COUNTS = "with " + _VALIDATED + """,
firsts as (select transaction_id, min(d) as first_d from g group by 1),
per_good as (
  select g.file_name,
         count(distinct case when g.d = f.first_d then g.transaction_id end) as inserted,
         count(case when g.d = f.first_d then 1 end) - count(distinct case when g.d = f.first_d then g.transaction_id end) as repeated,
         count(case when g.d > f.first_d then 1 end) as known
  from g join firsts f using (transaction_id) group by 1),
per_file as (
  select file_name, count(*) as rows,
         count(*) filter (where trans_date is null or amt is null or card_num is null or terminal is null) as rejected
  from v group by 1)
select p.file_name, """ + _ddate("p.file_name") + """ as delivery_date, p.rows, p.rejected, p.rows - p.rejected as good,
       coalesce(q.inserted, 0) as inserted, coalesce(q.repeated, 0) as repeated, coalesce(q.known, 0) as known
from per_file p left join per_good q using (file_name)
"""

PENDING_DELIVERIES = "with " + _DAYS + """,
ranked as (select delivery_date, dense_rank() over (order by delivery_date) as r from (select distinct delivery_date from files)),
kinds as (select delivery_date, count(distinct kind) as n from files group by 1)
select f.file_name, f.kind, f.delivery_date, k.n = 3 as complete
from files f join ranked r using (delivery_date) join kinds k using (delivery_date)
where r.r > 3
"""

LIVE_KEYS = """
select distinct 'cards' as source, pulled_at, rtrim(card_num) as key_value from card_pulls
union
select distinct 'accounts', pulled_at, account from account_pulls
union
select distinct 'clients', pulled_at, client_id from client_pulls
"""

DELETED_KEYS = """
with p as (select distinct pulled_at, client_id from client_pulls),
o as (select pulled_at, row_number() over (order by pulled_at) as ord from (select distinct pulled_at from client_pulls))
select o2.pulled_at, p.client_id
from p join o o1 on o1.pulled_at = p.pulled_at join o o2 on o2.ord = o1.ord + 1
where not exists (select 1 from p q where q.pulled_at = o2.pulled_at and q.client_id = p.client_id)
"""

RETURNED_KEYS = """
with p as (select distinct pulled_at, rtrim(card_num) as card_num from card_pulls),
o as (select pulled_at, row_number() over (order by pulled_at) as ord from (select distinct pulled_at from card_pulls)),
po as (select p.card_num, o.ord, o.pulled_at from p join o using (pulled_at)),
w as (select *, lag(ord) over (partition by card_num order by ord) as prev_ord from po)
select w.pulled_at, w.card_num, o.pulled_at as absent_since
from w join o on o.ord = w.prev_ord + 1
where w.prev_ord < w.ord - 1
"""

EXPIRED_DOCUMENTS = """
select distinct cast(pulled_at as date) as report_dt, 'passport' as kind, client_id as id
from client_pulls where passport_valid_to < cast(pulled_at as date)
union
select distinct cast(pulled_at as date), 'contract', account
from account_pulls where valid_to < cast(pulled_at as date)
"""

_PULL2 = """
o as (select pulled_at, row_number() over (order by pulled_at) as ord from (select distinct pulled_at from {t})),
w as (select max(coalesce(update_dt, create_dt + interval 1 second)) as wm
      from {t} where pulled_at = (select pulled_at from o where ord = 1))
"""

EXTRACT_INCREMENTAL = "with " + _PULL2.format(t="client_pulls") + """
select client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone,
       create_dt, update_dt
from client_pulls
where pulled_at = (select pulled_at from o where ord = 2) and coalesce(update_dt, create_dt) >= (select wm from w)
"""

EXTRACT_INCREMENTAL_CREATE_FIRST = "with " + _PULL2.format(t="account_pulls") + """
select account, valid_to, client, create_dt, update_dt
from account_pulls
where pulled_at = (select pulled_at from o where ord = 2) and coalesce(create_dt, update_dt) >= (select wm from w)
"""

# one row per (file, terminal): trimmed cells, greatest address (null lowest)
_TERMINAL_ROWS = f"""
t0 as (
  select trim(terminal_id) as terminal_id, trim(terminal_type) as terminal_type, trim(terminal_city) as terminal_city,
         trim(terminal_address) as terminal_address, cast({_ddate('file_name')} as timestamp) as t
  from terminal_delivery),
r as (
  select * exclude (rn) from (
    select *, row_number() over (partition by t, terminal_id
      order by terminal_address desc nulls last, terminal_type desc, terminal_city desc) as rn from t0)
  where rn = 1),
fo as (select t, row_number() over (order by t) as ord, count(*) over () as n from (select distinct t from r))
"""

CHANGED_ROWS = "with " + _TERMINAL_ROWS + """
select cast(b.t as date) as delivery_date, b.terminal_id,
       a.terminal_type is distinct from b.terminal_type as type_changed,
       a.terminal_city is distinct from b.terminal_city as city_changed,
       a.terminal_address is distinct from b.terminal_address as address_changed
from r a join fo fa on fa.t = a.t
join fo fb on fb.ord = fa.ord + 1
join r b on b.t = fb.t and b.terminal_id = a.terminal_id
where a.terminal_type is distinct from b.terminal_type or a.terminal_city is distinct from b.terminal_city
   or a.terminal_address is distinct from b.terminal_address
"""

SCD2_INITIAL = "with " + _TERMINAL_ROWS + """
select terminal_id, terminal_type, terminal_city, terminal_address,
       strftime(t, '%Y-%m-%d %H:%M:%S') as effective_from, '9999-12-31 00:00:00' as effective_to, 'N' as deleted_flg
from r where t = (select min(t) from r)
"""

# full-snapshot history: a version starts at a first appearance, a change, a
# return after a gap (N) or the first file of a gap (Y, last values)
HISTORY_REBUILD_TERMINALS = "with " + _TERMINAL_ROWS + """,
p as (select r.*, fo.ord, fo.n from r join fo using (t)),
x as (
  select *, lag(ord) over w as prev_ord, lead(ord) over w as next_ord,
         lag(terminal_type) over w as pt, lag(terminal_city) over w as pc, lag(terminal_address) over w as pa
  from p window w as (partition by terminal_id order by ord)),
ev as (
  select terminal_id, t as frm, 'N' as flag, terminal_type, terminal_city, terminal_address from x
  where prev_ord is null or prev_ord < ord - 1 or pt is distinct from terminal_type
     or pc is distinct from terminal_city or pa is distinct from terminal_address
  union all
  select x.terminal_id, g.t, 'Y', x.terminal_type, x.terminal_city, x.terminal_address
  from x join fo g on g.ord = x.ord + 1
  where (x.next_ord is null and x.ord < x.n) or x.next_ord > x.ord + 1)
select terminal_id, terminal_type, terminal_city, terminal_address,
       strftime(frm, '%Y-%m-%d %H:%M:%S') as effective_from,
       strftime(coalesce(lead(frm) over (partition by terminal_id order by frm) - interval 1 second,
                         timestamp '9999-12-31 00:00:00'), '%Y-%m-%d %H:%M:%S') as effective_to,
       flag as deleted_flg
from ev
"""

ALL: dict[str, str] = {
    "parse_dates": PARSE_DATES,
    "parse_decimal_comma": PARSE_DECIMAL_COMMA,
    "delivery_quarantine": DELIVERY_QUARANTINE,
    "transactions_file_load": TRANSACTIONS_FILE_LOAD,
    "fact_insert_new_observed": FACT_INSERT_NEW_OBSERVED,
    "blacklist_file_load": BLACKLIST_FILE_LOAD,
    "blacklist_insert_new_observed": BLACKLIST_INSERT_NEW_OBSERVED,
    "filter_success": FILTER_SUCCESS,
    "late_arrivals": LATE_ARRIVALS,
    "day_window": DAY_WINDOW,
    "lag_amount": LAG_AMOUNT,
    "band_join_20m": BAND_JOIN_20M,
    "probe_candidates": PROBE_CANDIDATES,
    "redelivered_conflicts": REDELIVERED_CONFLICTS,
    "delivery_quality_counts": DELIVERY_QUALITY_COUNTS,
    "pending_deliveries": PENDING_DELIVERIES,
    "live_keys": LIVE_KEYS,
    "deleted_keys": DELETED_KEYS,
    "returned_keys": RETURNED_KEYS,
    "expired_documents": EXPIRED_DOCUMENTS,
    "extract_incremental": EXTRACT_INCREMENTAL,
    "extract_incremental_create_first": EXTRACT_INCREMENTAL_CREATE_FIRST,
    "changed_rows": CHANGED_ROWS,
    "scd2_initial": SCD2_INITIAL,
    "history_rebuild_terminals": HISTORY_REBUILD_TERMINALS,
    "terminals_snapshot_load": HISTORY_REBUILD_TERMINALS,
}
