"""SQL for DuckDB that states what queries of this package return."""

#: Every term of every source compared, absent ones included.
SOURCE_AUDIT_SQL = r"""
with docs as (select coalesce(lang, '') lang, coalesce(source, '') source, coalesce(text, '') text, row_number() over () id from documents),
words as (select id, lang, source, unnest(regexp_extract_all(
  translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) term from docs),
kept as (select lang, term from words group by all having count(distinct id) >= 10),
places as (select distinct lang, source, true own from docs union all select distinct lang, null, false from docs),
counts as (select lang, source, term, count(*) n from words semi join kept using (lang, term) group by lang, term, rollup (source)),
filled as (select p.lang, p.source, p.own, k.term, coalesce(c.n, 0)::hugeint n from places p join kept k using (lang)
  left join counts c on c.lang = p.lang and c.term = k.term and c.source is not distinct from p.source),
shares as (select *, 1 + 1000000000 * (n + 2) // (sum(n) over w + 2 * count(*) over w) p from filled window w as (partition by lang, source)),
terms as (select s.lang, s.source, s.term item, (s.p - l.p) * (s.p - l.p) // (s.p + l.p) "value"
  from shares s join shares l on l.lang = s.lang and l.term = s.term and not l.own where s.own and s.n > 0 and s.p > l.p),
gaps as (select a.lang, a.source, b.source item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) "value"
  from shares a join shares b on a.lang = b.lang and a.term = b.term and a.source <> b.source where a.own and b.own group by all),
pairs as (select a.lang, a.source, b.source item, coalesce(g."value", 0) "value" from places a join places b on a.lang = b.lang and a.source <> b.source
  left join gaps g on g.lang = a.lang and g.source = a.source and g.item = b.source where a.own and b.own),
ranked as (select lang, source, 'pair' part, item, "value", row_number() over (partition by lang, source order by "value" desc, item) "rank" from pairs
  union all select lang, source, 'term', item, "value", row_number() over (partition by lang, source order by "value" desc, item) from terms
  qualify row_number() over (partition by lang, source order by "value" desc, item) <= 10)
select lang, source, part, item, "value"::bigint "value", "rank"::int "rank" from ranked
"""
