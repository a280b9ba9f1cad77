"""DuckDB reference queries for the narration jobs. The wording of prompts and narratives is not covered."""

from tillbook.jobs.common_sql import CLEANING_CTES
from tillbook.jobs.findings_sql import DOCUMENTS, build_slice_findings_query


def _format_search_term(number: str) -> str:
    return f"regexp_replace(printf('%.2f', {number}), '[.]?0{{1,2}}$', '')"


def _month(column: str, pattern: str = "%B %Y") -> str:
    return f"strftime(({column} || '-01')::DATE, '{pattern}')"


_SEARCH_TERMS = f"""[{_format_search_term("cleaned_revenue")}, {_format_search_term("cod_rate")}, {_format_search_term("segment_rate")}, {_format_search_term("delta")},
    {_month("true_peak_month", "%B")}, {_format_search_term("true_peak_revenue")}]"""

UTC_REPLY_DAY = "make_timestamp(epoch_us(replied_at))::DATE"

CHECKED_TEXTS_CTES = f"""{DOCUMENTS},
texts AS (
    SELECT *, {_SEARCH_TERMS} AS needles, replace(narrative, ',', '') AS bare,
           regexp_extract_all(bare, '[0-9]+([.][0-9]+)?') AS numbers
    FROM (SELECT DISTINCT * FROM model_replies WHERE narrative <> '') JOIN complete USING (report_id)
),
checked AS (SELECT *, list_transform(needles, lambda n: contains(bare, n)) AS hits FROM texts)"""

PROMPT_FACTS = f"""
WITH {DOCUMENTS}
SELECT report_id, format('INR {{:,.2f}}', cleaned_revenue) AS cleaned_text,
       format('INR {{:,.2f}}', raw_revenue) AS raw_text, format('INR {{:,.2f}}', delta) AS delta_text,
       array_to_string(list_transform(list_sort(map_entries(rates)),
                                      lambda e: printf('%s %.1f%%', e.key, e.value)), ', ') AS rates_text,
       {_month("true_peak_month")} AS peak_label, {_month("inflated_month")} AS inflated_label
FROM complete"""

OFFLINE_NARRATIVE_FACTS = f"""
WITH {DOCUMENTS},
ranked AS (
    SELECT report_id, first(key ORDER BY value DESC, key) AS top_method,
           list(printf('%.1f%% for %s', value, key) ORDER BY value DESC, key)[2:] AS others
    FROM (SELECT report_id, unnest(map_entries(rates), recursive := true) FROM complete) GROUP BY report_id
)
SELECT report_id, top_method, coalesce(array_to_string(others, ' and '), '') AS other_rates,
       {_month("true_peak_month")} AS peak_label, true_peak_month <> inflated_month AS peak_moved
FROM complete JOIN ranked USING (report_id)"""

NARRATION_ROUTES = f"""
WITH {CHECKED_TEXTS_CTES},
latest AS (
    FROM checked WHERE status = 'success'
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY replied_at DESC, reply_id DESC) = 1
)
SELECT report_id, if(reply_id IS NULL, 'offline', 'online') AS route, reply_id, tokens,
       coalesce(len(list_filter(hits, lambda hit: hit)), 6)::INTEGER AS figures_passed, figures_passed = 6 AS all_passed
FROM complete LEFT JOIN latest USING (report_id)"""

SAVED_NARRATIVE_CHECK = f"""
WITH {CHECKED_TEXTS_CTES}
SELECT reply_id, report_id, length(narrative)::INTEGER AS text_length,
       array_to_string(list_transform(hits, lambda hit: if(hit, 'PASS', 'FAIL')), ',') AS results,
       list_bool_and(hits) AS all_passed
FROM checked"""

FIGURE_CHECKS = f"""
WITH {CHECKED_TEXTS_CTES}
SELECT reply_id, figure, report_id, needle, passed,
       passed AND (figure = 'peak_month' OR list_contains(numbers::DOUBLE[], abs(try_cast(needle AS DOUBLE))))
           AS passed_strict
FROM (SELECT reply_id, report_id, numbers, unnest(needles) AS needle, unnest(hits) AS passed,
             unnest(['cleaned_revenue', 'cod_rate', 'segment_rate', 'delta', 'peak_month', 'peak_revenue']) AS figure
      FROM checked)"""

UNSUPPORTED_FIGURES = f"""
WITH {CHECKED_TEXTS_CTES},
supplied AS (
    SELECT *, list_transform(map_values(rates) || [
        cleaned_revenue, raw_revenue, delta, segment_tier, segment_rate, true_peak_revenue, apparent_revenue,
        corrected_revenue, true_peak_month[1:4]::DOUBLE, inflated_month[1:4]::DOUBLE], lambda n: abs(n)) AS allowed
    FROM texts
)
SELECT reply_id, report_id, len(numbers)::INTEGER AS number_count, len(strays)::INTEGER AS unsupported_count,
       strays[1] AS first_unsupported
FROM (SELECT *, list_filter(numbers, lambda n: NOT list_contains(allowed, n::DOUBLE)) AS strays FROM supplied)"""

NARRATIVE_FORMAT_CHECK = r"""
SELECT reply_id, headings, headings = 'situation,complication,resolution' AS sections_ok,
       word_count, word_count BETWEEN 200 AND 300 AS length_ok
FROM (
    SELECT DISTINCT reply_id, len(regexp_extract_all(narrative, '[^ \t\r\n]+'))::INTEGER AS word_count,
           coalesce(array_to_string(list_filter(
               list_transform(string_split(narrative, chr(10)),
                              lambda l: lower(regexp_extract(l, '^[ #*]*([A-Za-z]*)', 1))),
               lambda word: word IN ('situation', 'complication', 'resolution')), ','), '') AS headings
    FROM model_replies WHERE narrative <> '')"""

MODEL_USAGE_BY_DAY = f"""
WITH calls AS (
    SELECT DISTINCT *, {UTC_REPLY_DAY} AS reply_day, coalesce(status = 'success' AND narrative <> '', false) AS usable
    FROM model_replies
)
SELECT reply_day, count(*) AS calls, count(DISTINCT report_id) AS reports, count(*) FILTER (usable) AS usable_calls,
       count(*) FILTER (NOT usable) AS failed_calls, coalesce(sum(tokens), 0)::BIGINT AS total_tokens,
       (SELECT message FROM calls failed WHERE failed.reply_day = c.reply_day AND NOT usable AND message IS NOT NULL
        GROUP BY message ORDER BY count(*) DESC, message LIMIT 1) AS top_message
FROM calls c GROUP BY reply_day"""

_SOLD_PRODUCTS = (
    "SELECT DISTINCT product_id AS slice FROM submits WHERE category IS NOT NULL"
)

PRODUCT_NARRATIVE_FACTS = f"""
WITH {CLEANING_CTES}
SELECT product_id, cleaned_revenue, delta, cod_rate, segment_rate, true_peak_month, true_peak_revenue,
       list_count([cleaned_revenue, delta, cod_rate, segment_rate, length(true_peak_month), true_peak_revenue])::INTEGER
           AS figures_expected,
       figures_expected AS figures_passed
FROM (SELECT * RENAME (slice AS product_id) FROM ({build_slice_findings_query("product_id", _SOLD_PRODUCTS)}))"""
