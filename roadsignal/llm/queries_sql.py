"""DuckDB equivalents of the corpus queries expressible in SQL. They expect a ``documents`` view with unique ids."""

DEDUPLICATED_LINES = r"""
with split as (select doc_id, string_split(coalesce(text, ''), chr(10)) as lines from documents),
lines as (select doc_id, unnest(lines) as line, generate_subscripts(lines, 1) as place from split),
keyed as (
    select *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as line_key
    from lines),
shared as (
    select line_key, max(doc_id) as keeper from keyed where length(line_key) >= 20
    group by line_key having count(distinct doc_id) >= 3),
judged as (select *, coalesce(doc_id != keeper, false) as is_dropped from keyed left join shared using (line_key))
select doc_id, count(*) as n_lines, count(*) filter (is_dropped) as n_dropped,
    sha256(coalesce(string_agg(line, chr(10) order by place) filter (not is_dropped), '')) as kept_sha256
from judged group by doc_id
"""

DEDUPLICATED_PASSAGES = r"""
with split as (select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words from documents),
words as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split),
passages as (
    select *, if(count(*) over ahead = 35, string_agg(word, ' ') over ahead, null) as passage from words
    window ahead as (partition by doc_id order by place rows between current row and 34 following)),
repeated as (select passage, true as is_repeated from passages group by passage having count(passage) > 1),
judged as (
    select *, count(is_repeated) over (partition by doc_id order by place rows 34 preceding) > 0 as is_removed
    from passages left join repeated using (passage))
select doc_id, count(word) as n_words, count(*) filter (is_removed) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not is_removed), '')) as kept_sha256
from documents left join judged using (doc_id) group by doc_id
"""
