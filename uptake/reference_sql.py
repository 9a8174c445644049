"""DuckDB reference SQL stating what the jobs in ``uptake.jobs`` return, for tests.

Each constant is a complete query over the input tables registered as views
under their names, restating the cleaning and reporting rules independently
of the Spark code. The shared pieces (whitespace set, date parsing, flag
coercion, reason cleaning, the clean-fact chain and the fourteen measures)
are SQL fragments composed into one query per job; ``reference_sql()`` maps
job names to them.
"""

from __future__ import annotations

# Python's str.isspace() characters as DuckDB chr() code points.
_WS_POINTS = (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)
WHITESPACE_SQL = " || ".join(f"chr({p})" for p in _WS_POINTS)

# Unicode whitespace as an RE2 class (Python's \s): ASCII controls, separators, NEL, Z categories.
WS_RE = r"[\t-\r\x{1c}-\x{1f}\x{85}\pZ]"

DATE_COLUMNS = ("sugg_posted_date", "sugg_expiry_date", "dismissal_date", "response_date", "sugg_completion_date")


def strip(x: str) -> str:
    return f"trim({x}, ws.c)"


def parse_ts(x: str) -> str:
    t = strip(x)
    return f"""(CASE
      WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?')
        THEN try_strptime({t}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
      WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{4}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?')
        THEN try_strptime({t}, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y'])
      WHEN regexp_full_match({t}, '\\d{{2}}\\.\\d{{2}}\\.\\d{{4}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?')
        THEN try_strptime({t}, ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y'])
      WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(Z|[+-]\\d{{2}}:?\\d{{2}})')
        THEN try_strptime(substr({t}, 1, 19), '%Y-%m-%dT%H:%M:%S')
    END)"""


def coerce(x: str) -> str:
    t = strip(x)
    return f"""coalesce(CASE WHEN regexp_full_match({t}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?')
      THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS INTEGER) END, 0)"""


def clean_reason(x: str) -> str:
    lead = f"regexp_replace({x}, '^[0-9]+\\.{WS_RE}*', '')"
    return f"nullif(regexp_replace({strip(lead)}, '\\.+$', ''), '')"


def null_token_key(x: str) -> str:
    return f"(CASE WHEN {strip(x)} IN ('', 'nan', 'None') THEN NULL ELSE {strip(x)} END)"


WS_CTE = f"ws AS (SELECT {WHITESPACE_SQL} AS c)"

# Versions with row order, parsed dates and recency.
PARSED_CTE = f"""{WS_CTE},
v AS (SELECT s.*, row_number() OVER () AS rn FROM suggestion_versions s),
parsed AS (
  SELECT v.*, {", ".join(f"{parse_ts(c)} AS p_{c}" for c in DATE_COLUMNS)}
  FROM v, ws
),
dated AS (SELECT parsed.*, greatest({", ".join(f"p_{c}" for c in DATE_COLUMNS)}) AS recency FROM parsed),
latest AS (
  SELECT * FROM dated
  QUALIFY row_number() OVER (PARTITION BY guid ORDER BY recency DESC NULLS LAST, generated_date DESC, rn DESC) = 1
),
tm AS (SELECT m.*, row_number() OVER () AS rn FROM suggestion_type_map m),
tmap AS (
  SELECT k AS metric_sk, suggestion_type FROM (
    SELECT {null_token_key("metric_sk")} AS k, suggestion_type, rn FROM tm, ws
  ) WHERE k IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY rn) = 1
),
typed AS (
  SELECT latest.*, {strip("latest.metric_group_sk")} AS metric_group_sk_stripped, tmap.metric_sk, tmap.suggestion_type
  FROM latest CROSS JOIN ws LEFT JOIN tmap ON {null_token_key("latest.metric_group_sk")} = tmap.metric_sk
)"""

FACTS_CTE = f"""{PARSED_CTE},
kept AS (SELECT * FROM typed WHERE suggestion_type IN ('Schedule a Call', 'Send a VAE')),
flagged AS (
  SELECT kept.*,
    split_part(prod_name, '_', 1) AS country,
    CASE WHEN strpos(prod_name, '_') > 0 THEN substr(prod_name, strpos(prod_name, '_') + 1) END AS medicine,
    {coerce("actioned_vod__c")} AS act, {coerce("dismissed_vod__c")} AS dis, {coerce("marked_as_complete_vod__c")} AS comp,
    {clean_reason("survey_dismissal_answer_1")} AS dismissal_reason_clean
  FROM kept, ws
),
facts AS (
  SELECT guid, country, medicine, sugg_name, suggestion_type, p_sugg_posted_date AS sugg_posted_date,
    hcp_id, rep_id, salesforce_sk, dismissal_reason_clean,
    CAST((act = 1 OR comp = 1) AS INTEGER) AS is_accepted,
    CAST(dis = 1 AS INTEGER) AS is_dismissed,
    CAST((act = 1 OR comp = 1 OR dis = 1) AS INTEGER) AS is_adhered,
    CAST(act = 1 AS INTEGER) AS is_executed,
    1 - CAST((act = 1 OR comp = 1 OR dis = 1) AS INTEGER) AS is_ignored,
    generated_date,
    strftime(p_sugg_posted_date, '%Y-%m') AS month,
    CASE WHEN starts_with(sugg_name, 'CEI') THEN 'CEI' ELSE sugg_name END AS usecase
  FROM flagged
)"""

MEASURES = """CAST(count(*) AS BIGINT) AS total_suggestions,
  sum(is_adhered) / nullif(count(*), 0) AS adherence_rate,
  sum(is_accepted) / nullif(sum(is_accepted) + sum(is_dismissed), 0) AS acceptance_rate,
  sum(is_accepted) / nullif(count(*), 0) AS acceptance_rate_total,
  sum(is_executed) / nullif(sum(is_accepted), 0) AS execution_rate,
  sum(is_dismissed) / nullif(count(*), 0) AS dismissal_rate_total,
  sum(is_dismissed) / nullif(sum(is_accepted) + sum(is_dismissed), 0) AS dismissal_rate,
  sum(is_ignored) / nullif(count(*), 0) AS no_action_rate,
  CAST(coalesce(sum(is_ignored), 0) AS BIGINT) AS ignored_cnt,
  CAST(coalesce(sum(is_accepted), 0) AS BIGINT) AS accept_count,
  CAST(coalesce(sum(is_dismissed), 0) AS BIGINT) AS dismiss_count,
  CAST(coalesce(sum(is_executed), 0) AS BIGINT) AS exec_count,
  sum(is_accepted) / nullif(sum(is_adhered), 0) AS adherence_due_to_acceptance,
  sum(is_dismissed) / nullif(sum(is_adhered), 0) AS adherence_due_to_dismissal"""


def kpi_by(*keys: str) -> str:
    cols = ", ".join(keys)
    where = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""WITH {FACTS_CTE},
f AS (SELECT * EXCLUDE (sugg_name), usecase AS sugg_name FROM facts)
SELECT {cols}, {MEASURES} FROM f WHERE {where} GROUP BY {cols}"""


STRIP_TEXT_COLUMNS = f"""WITH {WS_CTE}
SELECT guid, generated_date, {strip("record_type_name_vod__c")} AS record_type_name_vod__c,
  {strip("suggestion_external_id_vod__c")} AS suggestion_external_id_vod__c
FROM suggestion_versions, ws"""

PARSE_SUGGESTION_DATES = f"""WITH {WS_CTE}
SELECT guid, generated_date, {", ".join(f"{parse_ts(c)} AS {c}" for c in DATE_COLUMNS)}
FROM suggestion_versions, ws"""

COERCE_RAW_FLAGS = f"""WITH {WS_CTE}
SELECT guid, generated_date, {coerce("adopted_vod__c")} AS adopted, {coerce("actioned_vod__c")} AS actioned,
  {coerce("dismissed_vod__c")} AS dismissed, {coerce("marked_as_complete_vod__c")} AS completed
FROM suggestion_versions, ws"""

SPLIT_PRODUCT_NAME = """SELECT prod_name, split_part(prod_name, '_', 1) AS country,
  CASE WHEN strpos(prod_name, '_') > 0 THEN substr(prod_name, strpos(prod_name, '_') + 1) END AS medicine
FROM (SELECT DISTINCT prod_name FROM suggestion_versions)"""

CLEAN_DISMISSAL_REASONS = f"""WITH {WS_CTE}
SELECT raw, {clean_reason("raw")} AS reason_clean
FROM (SELECT DISTINCT survey_dismissal_answer_1 AS raw FROM suggestion_versions), ws"""

TYPE_MAP_DEDUP = f"""WITH {PARSED_CTE}
SELECT metric_sk, suggestion_type FROM tmap"""

LATEST_SUGGESTION_VERSION = f"""WITH {PARSED_CTE}
SELECT guid, generated_date, recency, actioned_vod__c, dismissed_vod__c, marked_as_complete_vod__c, metric_group_sk
FROM latest"""

SUGGESTION_TYPE_JOIN = f"""WITH {PARSED_CTE}
SELECT guid, metric_group_sk_stripped AS metric_group_sk, metric_sk, suggestion_type FROM typed"""

ACTIONABLE_FILTER = f"""WITH {PARSED_CTE}
SELECT guid, suggestion_type FROM typed WHERE suggestion_type IN ('Schedule a Call', 'Send a VAE')"""

DERIVE_FUNNEL_FLAGS = f"""WITH {FACTS_CTE}
SELECT guid, is_accepted, is_dismissed, is_adhered, is_executed, is_ignored FROM facts"""

INGEST_CLEAN_FACTS = f"""WITH {FACTS_CTE}
SELECT guid, country, medicine, sugg_name, suggestion_type, sugg_posted_date, hcp_id, rep_id, salesforce_sk,
  dismissal_reason_clean, is_accepted, is_dismissed, is_adhered, is_executed, is_ignored, generated_date
FROM facts"""

LAKE_RANGE_SCAN = """SELECT guid, sugg_posted_date, actioned_vod__c, dismissed_vod__c, prod_name, generated_date
FROM suggestion_versions WHERE generated_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'"""

KPI_OVERALL = f"""WITH {FACTS_CTE}
SELECT {MEASURES} FROM facts"""

ADOPTION_FUNNEL = f"""WITH {FACTS_CTE},
c AS (SELECT count(*) AS n, coalesce(sum(is_adhered), 0) AS h, coalesce(sum(is_accepted), 0) AS a,
  coalesce(sum(is_executed), 0) AS e FROM facts),
s AS (
  SELECT 1 AS stage_order, 'Total Suggestions' AS stage, n AS cnt, n AS prev, n AS first FROM c
  UNION ALL SELECT 2, 'Adhered', h, n, n FROM c
  UNION ALL SELECT 3, 'Accepted', a, h, n FROM c
  UNION ALL SELECT 4, 'Executed', e, a, n FROM c
)
SELECT stage_order, stage, CAST(cnt AS BIGINT) AS count,
  CASE WHEN stage_order = 1 THEN 1.0 ELSE coalesce(cnt / nullif(first, 0), 0.0) END AS pct_of_total,
  CASE WHEN stage_order = 1 THEN 0.0 ELSE coalesce((prev - cnt) / nullif(prev, 0), 0.0) END AS drop_off_pct
FROM s"""

FUNNEL_BY_MARKET = f"""WITH {FACTS_CTE},
c AS (SELECT country, count(*) AS n, sum(is_adhered) AS h, sum(is_accepted) AS a, sum(is_executed) AS e
  FROM facts WHERE country IS NOT NULL GROUP BY country),
s AS (
  SELECT country, 1 AS stage_order, 'Total Suggestions' AS stage, n AS cnt, n AS prev, n AS first FROM c
  UNION ALL SELECT country, 2, 'Adhered', h, n, n FROM c
  UNION ALL SELECT country, 3, 'Accepted', a, h, n FROM c
  UNION ALL SELECT country, 4, 'Executed', e, a, n FROM c
)
SELECT country, stage_order, stage, CAST(cnt AS BIGINT) AS count,
  CASE WHEN stage_order = 1 THEN 1.0 ELSE coalesce(cnt / nullif(first, 0), 0.0) END AS pct_of_total,
  CASE WHEN stage_order = 1 THEN 0.0 ELSE coalesce((prev - cnt) / nullif(prev, 0), 0.0) END AS drop_off_pct
FROM s"""

DISMISSAL_PARETO = f"""WITH {FACTS_CTE},
r AS (SELECT dismissal_reason_clean AS reason, count(*) AS cnt FROM facts
  WHERE is_dismissed = 1 AND dismissal_reason_clean IS NOT NULL GROUP BY 1),
p AS (SELECT reason, cnt, cnt / sum(cnt) OVER () AS pct,
  row_number() OVER (ORDER BY cnt DESC, reason ASC) AS rank FROM r)
SELECT CAST(rank AS INTEGER) AS rank, reason, CAST(cnt AS BIGINT) AS count, pct,
  sum(pct) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pct
FROM p QUALIFY rank <= 10"""


def share_by(key: str) -> str:
    return f"""WITH {FACTS_CTE},
r AS (SELECT {key}, dismissal_reason_clean AS reason_clean, count(*) AS cnt FROM facts
  WHERE is_dismissed = 1 AND dismissal_reason_clean IS NOT NULL AND {key} IS NOT NULL GROUP BY 1, 2)
SELECT {key}, reason_clean, CAST(cnt AS BIGINT) AS count, cnt / sum(cnt) OVER (PARTITION BY {key}) AS pct FROM r"""


def _reach(scope: tuple[str, ...]) -> str:
    keys = ", ".join([*scope, "customer_type"])
    where = " AND ".join(f"{k} IS NOT NULL" for k in scope) or "TRUE"
    return f"""WITH {FACTS_CTE},
t AS (SELECT *, CASE WHEN ends_with(hcp_id, 'HCO') THEN 'HCO' ELSE 'HCP' END AS customer_type FROM facts WHERE {where}),
g AS (SELECT {keys}, count(*) AS suggestions, count(DISTINCT hcp_id) AS customers, count(DISTINCT rep_id) AS reps
  FROM t GROUP BY {keys})
SELECT {keys}, CAST(suggestions AS BIGINT) AS suggestions, CAST(customers AS BIGINT) AS customers, CAST(reps AS BIGINT) AS reps,
  CAST(CASE WHEN customers > 0 THEN suggestions // customers ELSE 0 END AS BIGINT) AS per_customer,
  CAST(CASE WHEN reps > 0 THEN suggestions // reps ELSE 0 END AS BIGINT) AS per_rep
FROM g"""


SALESFORCE_COVERAGE = f"""WITH {FACTS_CTE},
t AS (SELECT *, CASE WHEN ends_with(hcp_id, 'HCO') THEN 'HCO' ELSE 'HCP' END AS customer_type FROM facts
  WHERE salesforce_sk IS NOT NULL AND medicine IS NOT NULL),
g AS (SELECT salesforce_sk, customer_type, medicine, count(*) AS suggestions, count(DISTINCT rep_id) AS reps,
  count(DISTINCT hcp_id) AS customers FROM t GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY suggestions DESC, salesforce_sk, customer_type, medicine) AS INTEGER) AS rank,
  salesforce_sk, replace(salesforce_sk, 'NBX_CMRCL_', '') AS salesforce_short, customer_type, medicine,
  CAST(suggestions AS BIGINT) AS suggestions, CAST(reps AS BIGINT) AS reps, CAST(customers AS BIGINT) AS customers,
  CAST(CASE WHEN customers > 0 THEN suggestions // customers ELSE 0 END AS BIGINT) AS per_customer,
  CAST(CASE WHEN reps > 0 THEN suggestions // reps ELSE 0 END AS BIGINT) AS per_rep
FROM g QUALIFY rank <= 10"""

RUN_SUMMARY = f"""WITH {FACTS_CTE}
SELECT CAST(count(*) AS BIGINT) AS rows,
  list_sort(list_distinct(list(country) FILTER (WHERE country IS NOT NULL))) AS markets,
  list_sort(list_distinct(list(medicine) FILTER (WHERE medicine IS NOT NULL))) AS medicines,
  CAST(coalesce(sum(is_accepted), 0) AS BIGINT) AS accepted,
  CAST(coalesce(sum(is_dismissed), 0) AS BIGINT) AS dismissed,
  CAST(coalesce(sum(is_ignored), 0) AS BIGINT) AS ignored,
  sum(is_accepted) / nullif(count(*), 0) AS accepted_share,
  sum(is_dismissed) / nullif(count(*), 0) AS dismissed_share,
  sum(is_ignored) / nullif(count(*), 0) AS ignored_share
FROM facts"""

MARKET_LABEL_LOOKUP = f"""WITH {FACTS_CTE},
m AS (SELECT DISTINCT country FROM facts WHERE country IS NOT NULL)
SELECT m.country, coalesce(n.name, m.country) AS name, coalesce(n.name, m.country) || ' (' || m.country || ')' AS label
FROM m LEFT JOIN market_names n ON n.code = m.country"""

MEDICINE_RANKING = f"""WITH k AS ({kpi_by("medicine")})
SELECT CAST(row_number() OVER (ORDER BY total_suggestions DESC, medicine) AS INTEGER) AS rank, medicine, total_suggestions,
  adherence_rate, acceptance_rate, dismissal_rate, accept_count, dismiss_count, accept_count + dismiss_count AS adhered
FROM k"""

USECASE_RANKING_PAGES = f"""WITH k AS ({kpi_by("medicine", "sugg_name")}),
b AS (SELECT *, sum(total_suggestions) OVER (PARTITION BY medicine) AS bt FROM k),
r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY bt DESC, medicine) AS INTEGER) AS brand_rank,
  CAST(row_number() OVER (PARTITION BY medicine ORDER BY total_suggestions DESC, sugg_name) AS INTEGER) AS uc_rank FROM b)
SELECT medicine, sugg_name, brand_rank, uc_rank, CAST((uc_rank - 1) // 8 + 1 AS INTEGER) AS page, total_suggestions FROM r"""

FLAGGED_USECASES = f"""WITH k AS ({kpi_by("medicine", "sugg_name")})
SELECT medicine AS brand, sugg_name AS usecase,
  CASE WHEN acceptance_rate_total < 0.5 THEN 'low acceptance' WHEN dismissal_rate_total > 0.2 THEN 'dismissal'
       WHEN no_action_rate > 0.2 THEN 'no action' END AS metric,
  CASE WHEN acceptance_rate_total < 0.5 THEN acceptance_rate_total WHEN dismissal_rate_total > 0.2 THEN dismissal_rate_total
       WHEN no_action_rate > 0.2 THEN no_action_rate END AS value,
  total_suggestions AS suggestions
FROM k WHERE acceptance_rate_total < 0.5 OR dismissal_rate_total > 0.2 OR no_action_rate > 0.2"""

STRONG_USECASES = f"""WITH k AS ({kpi_by("medicine", "sugg_name")})
SELECT CAST(row_number() OVER (ORDER BY acceptance_rate_total DESC, medicine, sugg_name) AS INTEGER) AS position,
  medicine AS brand, sugg_name AS usecase, acceptance_rate_total AS acceptance, total_suggestions AS suggestions,
  CASE WHEN acceptance_rate_total >= 0.8 THEN 'very good' ELSE 'good' END AS tier
FROM k WHERE total_suggestions >= 50 AND acceptance_rate_total >= 0.7 AND dismissal_rate_total <= 0.2 AND no_action_rate <= 0.2"""


def _band(x: str, bounds: tuple[float, ...]) -> str:
    return "CASE WHEN {x} IS NULL THEN NULL ELSE {s} END".format(
        x=x, s=" + ".join(f"CAST({x} >= {b} AS INTEGER)" for b in bounds)
    )


RATE_BANDS = f"""WITH k AS ({kpi_by("medicine", "sugg_name")})
SELECT medicine, sugg_name,
  {_band("acceptance_rate_total", (0.31, 0.51, 0.71))} AS heat_band,
  {_band("acceptance_rate_total", (0.40, 0.60, 0.80))} AS acc_band,
  {_band("dismissal_rate_total", (0.10, 0.20, 0.35))} AS dis_band,
  {_band("no_action_rate", (0.30, 0.50))} AS noa_band,
  dismissal_rate_total <= 0.01 AS dis_zero, no_action_rate <= 0.01 AS noa_zero
FROM k"""

VERSION_CHURN = """WITH g AS (SELECT *, count(*) AS copies FROM suggestion_versions GROUP BY ALL),
d AS (SELECT generated_date, sum(copies) AS rows, sum(copies - 1) AS repeats,
  count(*) FILTER (WHERE guid IS NOT NULL) AS distinct_guid_rows FROM g GROUP BY generated_date),
f AS (SELECT first_day AS generated_date, count(*) AS new_guids FROM
  (SELECT guid, min(generated_date) AS first_day FROM suggestion_versions WHERE guid IS NOT NULL GROUP BY guid) GROUP BY 1)
SELECT d.generated_date, CAST(rows AS BIGINT) AS rows, CAST(repeats AS BIGINT) AS repeats,
  CAST(coalesce(new_guids, 0) AS BIGINT) AS new_guids,
  CAST(distinct_guid_rows - coalesce(new_guids, 0) AS BIGINT) AS later_versions
FROM d LEFT JOIN f USING (generated_date)"""

EXTRACT_FILE_SELECT = """SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
  CAST(row_number() OVER (ORDER BY file_name) AS INTEGER) AS file_order
FROM extract_lines WHERE regexp_full_match(file_name, 'NBX_SUGGESTION_EXTRACT_.*\\.txt') GROUP BY file_name"""

RESPONSE_SCREENING = f"""WITH {WS_CTE}
SELECT key, CASE WHEN text IS NULL OR starts_with({strip("text")}, chr(9888)) THEN 'error' ELSE 'ok' END AS status,
  CASE WHEN text IS NULL OR starts_with({strip("text")}, chr(9888)) THEN NULL ELSE {strip("text")} END AS clean
FROM model_responses, ws"""

REFERENCE_SQL = {
    "strip_text_columns": STRIP_TEXT_COLUMNS,
    "parse_suggestion_dates": PARSE_SUGGESTION_DATES,
    "coerce_raw_flags": COERCE_RAW_FLAGS,
    "split_product_name": SPLIT_PRODUCT_NAME,
    "clean_dismissal_reasons": CLEAN_DISMISSAL_REASONS,
    "type_map_dedup": TYPE_MAP_DEDUP,
    "latest_suggestion_version": LATEST_SUGGESTION_VERSION,
    "suggestion_type_join": SUGGESTION_TYPE_JOIN,
    "actionable_filter": ACTIONABLE_FILTER,
    "derive_funnel_flags": DERIVE_FUNNEL_FLAGS,
    "ingest_clean_facts": INGEST_CLEAN_FACTS,
    "lake_range_scan": LAKE_RANGE_SCAN,
    "kpi_overall": KPI_OVERALL,
    "kpi_by_market": kpi_by("country"),
    "kpi_by_medicine": kpi_by("medicine"),
    "kpi_by_month": kpi_by("month"),
    "kpi_by_market_medicine": kpi_by("country", "medicine"),
    "kpi_by_market_month": kpi_by("country", "month"),
    "kpi_by_medicine_usecase": kpi_by("medicine", "sugg_name"),
    "kpi_by_usecase": kpi_by("sugg_name"),
    "kpi_by_market_usecase": kpi_by("country", "sugg_name"),
    "kpi_by_market_medicine_usecase": kpi_by("country", "medicine", "sugg_name"),
    "adoption_funnel": ADOPTION_FUNNEL,
    "funnel_by_market": FUNNEL_BY_MARKET,
    "dismissal_pareto": DISMISSAL_PARETO,
    "dismissal_share_by_market": share_by("country"),
    "dismissal_share_by_medicine": share_by("medicine"),
    "customer_reach": _reach(()),
    "reach_by_market": _reach(("country",)),
    "salesforce_coverage": SALESFORCE_COVERAGE,
    "run_summary": RUN_SUMMARY,
    "market_label_lookup": MARKET_LABEL_LOOKUP,
    "medicine_ranking": MEDICINE_RANKING,
    "usecase_ranking_pages": USECASE_RANKING_PAGES,
    "flagged_usecases": FLAGGED_USECASES,
    "strong_usecases": STRONG_USECASES,
    "rate_bands": RATE_BANDS,
    "version_churn": VERSION_CHURN,
    "extract_file_select": EXTRACT_FILE_SELECT,
    "response_screening": RESPONSE_SCREENING,
}


# ---------------------------------------------------------------- anomaly rules and report tables

KPI_BASE = f"""WITH {FACTS_CTE},
f AS (SELECT * EXCLUDE (sugg_name), usecase AS sugg_name FROM facts)"""


def kpi_cte(name: str, *keys: str) -> str:
    cols = ", ".join(keys)
    where = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"{name} AS (SELECT {cols}, {MEASURES} FROM f WHERE {where} GROUP BY {cols})"


def pct1(x: str) -> str:
    return f"printf('%.1f', ({x}) * 100) || '%'"


def round4(x: str) -> str:
    return f"CAST(printf('%.4f', {x}) AS DOUBLE)"


def _zscore(source: str, metrics: tuple[str, ...], group: str | None, rule: int, scope: str | None = None) -> str:
    keys = [group] if group else []
    scoped = [f"{scope} AS scope"] if scope else []
    part = ", ".join([*(["scope"] if scope else []), *keys, "metric"])
    long = " UNION ALL ".join(
        f"SELECT {', '.join(scoped + keys + ['month'])}, {i} AS metric_order, '{m}' AS metric, {m} AS value FROM {source}"
        for i, m in enumerate(metrics)
    )
    dim = group if group else "'overall'"
    return f"""(WITH long AS ({long}),
s AS (SELECT *, count(*) OVER (PARTITION BY {part}) AS n,
    avg(value) OVER (PARTITION BY {part} ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mean,
    stddev_samp(value) OVER (PARTITION BY {part} ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sd,
    row_number() OVER (PARTITION BY {part} ORDER BY month DESC) AS rk FROM long),
z AS (SELECT *, (value - mean) / sd AS z,
    CASE WHEN mean = 0 THEN 0.0 ELSE (value - mean) / mean * 100 END AS change
  FROM s WHERE rk = 1 AND n >= 3 AND value IS NOT NULL AND sd IS NOT NULL AND sd >= 1e-12)
SELECT {"scope, " if scope else ""}CASE WHEN abs(z) >= 2.0 THEN 'critical' ELSE 'warning' END AS severity, metric, {dim} AS dimension,
  {round4("value")} AS current_value, {round4("mean")} AS reference_value,
  CASE WHEN z > 0 THEN 'spike' ELSE 'drop' END AS direction,
  metric || ' for ' || {dim} || ' in ' || month || ': ' || {pct1("value")} || ' ('
    || CASE WHEN z > 0 THEN 'spike' ELSE 'drop' END || ' of ' || printf('%.0f', abs(change))
    || '% vs historical avg ' || {pct1("mean")} || '). Z-score: ' || printf('%+.1f', z) AS explanation,
  {rule} AS rule, metric_order
FROM z WHERE abs(z) >= 1.5)"""


def _threshold(source: str, group: str, rules: tuple[tuple[str, float, str, str], ...], rule: int,
               scope: str | None = None) -> str:
    parts = []
    for i, (metric, bound, kind, severity) in enumerate(rules):
        op, direction, words = ("<", "drop", "is below the minimum") if kind == "min" else (">", "spike", "exceeds the maximum")
        parts.append(
            f"""SELECT {f"{scope} AS scope, " if scope else ""}'{severity}' AS severity, '{metric}' AS metric, {group} AS dimension, {round4(metric)} AS current_value,
  {bound} AS reference_value, '{direction}' AS direction,
  '{metric} for ' || {group} || ': ' || {pct1(metric)} || ' {words} threshold of ' || {pct1(str(bound))} AS explanation,
  {rule} AS rule, {i} AS metric_order
FROM {source} WHERE {metric} {op} {bound}"""
        )
    return "(" + " UNION ALL ".join(parts) + ")"


MARKET_RULES = (("adherence_rate", 0.5, "min", "warning"), ("no_action_rate", 0.35, "max", "warning"),
                ("dismissal_rate_total", 0.4, "max", "critical"))
MEDICINE_RULES = (("adherence_rate", 0.5, "min", "warning"), ("no_action_rate", 0.35, "max", "warning"))
MONTHLY = ("adherence_rate", "acceptance_rate_total", "dismissal_rate_total", "no_action_rate")
MARKET_MONTHLY = ("adherence_rate", "acceptance_rate_total", "no_action_rate")
ANOMALY_COLS = "severity, metric, dimension, current_value, reference_value, direction, explanation"

ANOMALY_CTES = f"""{KPI_BASE},
{kpi_cte("km", "month")}, {kpi_cte("kcm", "country", "month")}, {kpi_cte("kc", "country")}, {kpi_cte("kmed", "medicine")},
parts AS (
  {_zscore("km", MONTHLY, None, 1)} UNION ALL {_zscore("kcm", MARKET_MONTHLY, "country", 2)}
  UNION ALL {_threshold("kc", "country", MARKET_RULES, 3)} UNION ALL {_threshold("kmed", "medicine", MEDICINE_RULES, 4)}
),
report AS (
  SELECT CAST(row_number() OVER (ORDER BY CASE WHEN severity = 'critical' THEN 0 ELSE 1 END, metric, dimension, rule,
    metric_order) AS INTEGER) AS position, {ANOMALY_COLS} FROM parts
)"""

MONTHLY_ZSCORE_ANOMALIES = f"""{KPI_BASE}, {kpi_cte("km", "month")}
SELECT {ANOMALY_COLS} FROM {_zscore("km", MONTHLY, None, 1)}"""

MARKET_MONTH_ZSCORE_ANOMALIES = f"""{KPI_BASE}, {kpi_cte("kcm", "country", "month")}
SELECT {ANOMALY_COLS} FROM {_zscore("kcm", MARKET_MONTHLY, "country", 2)}"""

MARKET_THRESHOLD_ANOMALIES = f"""{KPI_BASE}, {kpi_cte("kc", "country")}
SELECT {ANOMALY_COLS} FROM {_threshold("kc", "country", MARKET_RULES, 3)}"""

MEDICINE_THRESHOLD_ANOMALIES = f"""{KPI_BASE}, {kpi_cte("kmed", "medicine")}
SELECT {ANOMALY_COLS} FROM {_threshold("kmed", "medicine", MEDICINE_RULES, 4)}"""

ANOMALY_REPORT = f"""{ANOMALY_CTES}
SELECT position, {ANOMALY_COLS} FROM report"""

TOP_ANOMALIES = f"""{ANOMALY_CTES}
SELECT position, upper(severity) AS severity, metric, dimension, current_value,
  CASE WHEN length(explanation) > 85 THEN substr(explanation, 1, 82) || '...' ELSE explanation END AS explanation
FROM report WHERE position <= 12"""

USECASE_CALLOUTS = f"""{KPI_BASE}, {kpi_cte("k", "medicine", "sugg_name")},
r AS (SELECT *, row_number() OVER (PARTITION BY medicine ORDER BY total_suggestions DESC, sugg_name) AS uc_rank FROM k),
c AS (
  SELECT medicine, (uc_rank - 1) // 8 + 1 AS page, uc_rank, 0 AS t, sugg_name, 'acceptance rate' AS metric, * EXCLUDE (medicine, sugg_name, uc_rank)
    FROM r WHERE acceptance_rate_total < 0.5
  UNION ALL SELECT medicine, (uc_rank - 1) // 8 + 1, uc_rank, 1, sugg_name, 'dismissal rate', * EXCLUDE (medicine, sugg_name, uc_rank)
    FROM r WHERE dismissal_rate_total > 0.2
  UNION ALL SELECT medicine, (uc_rank - 1) // 8 + 1, uc_rank, 2, sugg_name, 'no action rate', * EXCLUDE (medicine, sugg_name, uc_rank)
    FROM r WHERE no_action_rate > 0.2
),
s AS (SELECT *, row_number() OVER (PARTITION BY medicine, page ORDER BY uc_rank, t) AS seq FROM c)
SELECT medicine, CAST(page AS INTEGER) AS page, CAST(seq AS INTEGER) AS seq, sugg_name AS use_case, metric,
  CAST(printf('%.3f', acceptance_rate_total) AS DOUBLE) AS acceptance_rate,
  CAST(printf('%.3f', dismissal_rate_total) AS DOUBLE) AS dismissal_rate,
  CAST(printf('%.3f', no_action_rate) AS DOUBLE) AS no_action_rate, total_suggestions
FROM s WHERE seq <= 6"""

MARKET_FLAGGED_USECASES = f"""{KPI_BASE}, {kpi_cte("k", "country", "medicine", "sugg_name")}
SELECT country, medicine AS brand, sugg_name AS usecase,
  CASE WHEN acceptance_rate_total < 0.5 THEN 'low acceptance' WHEN dismissal_rate_total > 0.2 THEN 'dismissal'
       WHEN no_action_rate > 0.2 THEN 'no action' END AS metric,
  CASE WHEN acceptance_rate_total < 0.5 THEN acceptance_rate_total WHEN dismissal_rate_total > 0.2 THEN dismissal_rate_total
       WHEN no_action_rate > 0.2 THEN no_action_rate END AS value,
  total_suggestions AS suggestions, total_suggestions < 50 AS low_volume
FROM k WHERE acceptance_rate_total < 0.5 OR dismissal_rate_total > 0.2 OR no_action_rate > 0.2"""

MARKET_STRONG_USECASES = f"""{KPI_BASE}, {kpi_cte("k", "country", "medicine", "sugg_name")}
SELECT country,
  CAST(row_number() OVER (PARTITION BY country ORDER BY acceptance_rate_total DESC, medicine, sugg_name) AS INTEGER) AS position,
  medicine AS brand, sugg_name AS usecase, acceptance_rate_total AS acceptance, total_suggestions AS suggestions,
  CASE WHEN acceptance_rate_total >= 0.8 THEN 'very good' ELSE 'good' END AS tier
FROM k WHERE total_suggestions >= 50 AND acceptance_rate_total >= 0.7 AND dismissal_rate_total <= 0.2 AND no_action_rate <= 0.2"""


def _label(x: str, width: int) -> str:
    return f"CASE WHEN length({x}) > {width} THEN substr({x}, 1, {width - 3}) || '...' ELSE {x} END"


TOP_DISMISSAL_REASONS = f"""WITH p AS ({DISMISSAL_PARETO})
SELECT rank, reason, count, pct, {_label("reason", 50)} AS label,
  CASE WHEN rank <= 2 THEN CAST(rank AS VARCHAR) || '. ' || {_label("reason", 60)} END AS numbered
FROM p WHERE rank <= 5"""

TOP_REASONS_BY_MARKET = f"""WITH {FACTS_CTE},
r AS (SELECT country, dismissal_reason_clean AS reason, count(*) AS cnt FROM facts
  WHERE is_dismissed = 1 AND dismissal_reason_clean IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, cnt / sum(cnt) OVER (PARTITION BY country) AS pct,
  row_number() OVER (PARTITION BY country ORDER BY cnt DESC, reason) AS rank FROM r)
SELECT country, CAST(rank AS INTEGER) AS rank, reason, CAST(cnt AS BIGINT) AS count, pct,
  sum(pct) OVER (PARTITION BY country ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pct,
  {_label("reason", 50)} AS label
FROM p QUALIFY rank <= 5"""

SALESFORCE_COVERAGE_BY_MARKET = f"""WITH {FACTS_CTE},
t AS (SELECT *, CASE WHEN ends_with(hcp_id, 'HCO') THEN 'HCO' ELSE 'HCP' END AS customer_type FROM facts
  WHERE salesforce_sk IS NOT NULL AND medicine IS NOT NULL AND country IS NOT NULL),
g AS (SELECT country, salesforce_sk, customer_type, medicine, count(*) AS suggestions, count(DISTINCT rep_id) AS reps,
  count(DISTINCT hcp_id) AS customers FROM t GROUP BY 1, 2, 3, 4)
SELECT country,
  CAST(row_number() OVER (PARTITION BY country ORDER BY suggestions DESC, salesforce_sk, customer_type, medicine) AS INTEGER) AS rank,
  salesforce_sk, replace(salesforce_sk, 'NBX_CMRCL_', '') AS salesforce_short, customer_type, medicine,
  CAST(suggestions AS BIGINT) AS suggestions, CAST(reps AS BIGINT) AS reps, CAST(customers AS BIGINT) AS customers,
  CAST(CASE WHEN customers > 0 THEN suggestions // customers ELSE 0 END AS BIGINT) AS per_customer,
  CAST(CASE WHEN reps > 0 THEN suggestions // reps ELSE 0 END AS BIGINT) AS per_rep
FROM g QUALIFY rank <= 10"""

USECASE_HEATMAP = f"""{KPI_BASE}, {kpi_cte("k", "medicine", "sugg_name")},
top AS (SELECT sugg_name, row_number() OVER (ORDER BY sum(total_suggestions) DESC, sugg_name) AS column_order
  FROM k GROUP BY sugg_name QUALIFY column_order <= 10),
meds AS (SELECT DISTINCT medicine FROM k)
SELECT meds.medicine, top.sugg_name, CAST(top.column_order AS INTEGER) AS column_order, k.acceptance_rate_total
FROM meds CROSS JOIN top LEFT JOIN k ON k.medicine = meds.medicine AND k.sugg_name = top.sugg_name"""

USECASE_HEATMAP_BY_MARKET = f"""{KPI_BASE}, {kpi_cte("k", "country", "medicine", "sugg_name")},
top AS (SELECT country, sugg_name, row_number() OVER (PARTITION BY country ORDER BY sum(total_suggestions) DESC, sugg_name) AS column_order
  FROM k GROUP BY country, sugg_name QUALIFY column_order <= 10),
meds AS (SELECT DISTINCT country, medicine FROM k)
SELECT meds.country, meds.medicine, top.sugg_name, CAST(top.column_order AS INTEGER) AS column_order, k.acceptance_rate_total
FROM meds JOIN top ON top.country = meds.country
LEFT JOIN k ON k.country = meds.country AND k.medicine = meds.medicine AND k.sugg_name = top.sugg_name"""

MARKET_SCORECARD = f"""{KPI_BASE}, {kpi_cte("k", "country")}
SELECT k.country, coalesce(n.name, k.country) || ' (' || k.country || ')' AS label,
  format('{{:,}}', total_suggestions) AS total_text,
  coalesce(printf('%.0f', acceptance_rate_total * 100) || '%', 'N/A') AS acc_text,
  coalesce(printf('%.0f', dismissal_rate_total * 100) || '%', 'N/A') AS dis_text,
  coalesce(printf('%.0f', no_action_rate * 100) || '%', 'N/A') AS noa_text,
  {_band("acceptance_rate_total", (0.40, 0.60, 0.80))} AS acc_band,
  {_band("dismissal_rate_total", (0.10, 0.20, 0.35))} AS dis_band,
  {_band("no_action_rate", (0.30, 0.50))} AS noa_band
FROM k LEFT JOIN market_names n ON n.code = k.country"""

REFERENCE_SQL.update(
    {
        "monthly_zscore_anomalies": MONTHLY_ZSCORE_ANOMALIES,
        "market_month_zscore_anomalies": MARKET_MONTH_ZSCORE_ANOMALIES,
        "market_threshold_anomalies": MARKET_THRESHOLD_ANOMALIES,
        "medicine_threshold_anomalies": MEDICINE_THRESHOLD_ANOMALIES,
        "anomaly_report": ANOMALY_REPORT,
        "top_anomalies": TOP_ANOMALIES,
        "usecase_callouts": USECASE_CALLOUTS,
        "market_flagged_usecases": MARKET_FLAGGED_USECASES,
        "market_strong_usecases": MARKET_STRONG_USECASES,
        "top_dismissal_reasons": TOP_DISMISSAL_REASONS,
        "top_reasons_by_market": TOP_REASONS_BY_MARKET,
        "salesforce_coverage_by_market": SALESFORCE_COVERAGE_BY_MARKET,
        "usecase_heatmap": USECASE_HEATMAP,
        "usecase_heatmap_by_market": USECASE_HEATMAP_BY_MARKET,
        "market_scorecard": MARKET_SCORECARD,
    }
)


REP_ADOPTION = f"""{KPI_BASE}, {kpi_cte("k", "country", "rep_id")}
SELECT *, total_suggestions < 50 AS low_volume FROM k"""

DISMISSAL_REASON_TREND = f"""WITH {FACTS_CTE},
r AS (SELECT country, month, dismissal_reason_clean AS reason_clean, count(*) AS cnt FROM facts
  WHERE is_dismissed = 1 AND dismissal_reason_clean IS NOT NULL AND country IS NOT NULL AND month IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT country, month, reason_clean, CAST(cnt AS BIGINT) AS count, cnt / sum(cnt) OVER (PARTITION BY country, month) AS pct
FROM r"""

REFERENCE_SQL.update({"rep_adoption": REP_ADOPTION, "dismissal_reason_trend": DISMISSAL_REASON_TREND})


# ---------------------------------------------------------------- audit, routing and responses

OWNERS_CTE = f"""{WS_CTE},
o AS (
  SELECT upper({strip("regexp_replace(country_code, '^' || chr(65279), '')")}) AS country_code,
    {strip("owner_name")} AS owner_name, {strip("owner_email")} AS owner_email,
    CASE WHEN cc_emails IS NULL OR {strip("cc_emails")} = '<TBD>' THEN []::VARCHAR[]
      ELSE list_filter(list_transform(string_split_regex(cc_emails, '[;,]'), lambda x: trim(x, ws.c)), lambda x: x <> '' AND x <> '<TBD>')
    END AS cc,
    role
  FROM market_owners, ws
),
audited AS (
  SELECT *, coalesce(regexp_full_match(owner_email, '[^@{WS_RE[1:-1]}]+@[^@{WS_RE[1:-1]}]+\\.[^@{WS_RE[1:-1]}]+'), false) AS resolved,
    count(*) OVER (PARTITION BY country_code) > 1 AS duplicate
  FROM o WHERE country_code IS NOT NULL AND country_code <> ''
)"""

OWNER_TABLE_AUDIT = f"""WITH {OWNERS_CTE}
SELECT country_code, owner_name, owner_email, cc, role, resolved, duplicate FROM audited"""

UNROUTED_MARKETS = f"""WITH {FACTS_CTE}, {OWNERS_CTE.removeprefix(WS_CTE + ",")},
m AS (SELECT DISTINCT upper(trim(country, ws.c)) AS country FROM facts, ws WHERE country IS NOT NULL),
g AS (SELECT country_code, count(*) AS n, bool_and(resolved) AS ok FROM audited GROUP BY 1)
SELECT m.country, CASE WHEN g.n IS NULL THEN 'no_owner' WHEN g.n > 1 THEN 'duplicate_owner' ELSE 'unresolved_owner' END AS reason
FROM m LEFT JOIN g ON g.country_code = m.country
WHERE g.n IS NULL OR g.n > 1 OR NOT g.ok"""

INGEST_AUDIT = f"""WITH {FACTS_CTE},
raw AS (SELECT 'rows_read' AS measure, count(*) AS value FROM parsed
  {"".join(f" UNION ALL SELECT 'parsed_{c}', count(p_{c}) FROM parsed" for c in DATE_COLUMNS)}),
dd AS (SELECT 'after_dedup' AS measure, count(*) AS value FROM typed UNION ALL SELECT 'typed', count(metric_sk) FROM typed),
kc AS (SELECT 'actionable' AS measure, count(*) AS value FROM facts
  UNION ALL SELECT 'with_reason', count(dismissal_reason_clean) FROM facts),
parts AS (SELECT * FROM raw UNION ALL SELECT * FROM dd UNION ALL SELECT * FROM kc)
SELECT measure, CAST(value AS BIGINT) AS value FROM parts
UNION ALL SELECT 'duplicates_removed', CAST((SELECT count(*) FROM parsed) - (SELECT count(*) FROM typed) AS BIGINT)
UNION ALL SELECT 'type_' || coalesce(suggestion_type, 'null'), CAST(count(*) AS BIGINT) FROM typed GROUP BY suggestion_type
UNION ALL SELECT 'market_' || coalesce(country, 'null'), CAST(count(*) AS BIGINT) FROM facts GROUP BY country"""

REASONS_CTE = f"""{WS_CTE},
c AS (SELECT key, text, expected, coalesce(regexp_extract(text, '(?s)\\[.*\\]'), '') AS span FROM model_responses
  WHERE starts_with(key, 'callouts|')),
x AS (
  SELECT key,
    CASE WHEN text IS NULL OR starts_with({strip("text")}, chr(9888)) THEN 'error'
         WHEN span = '' THEN 'no_array'
         WHEN NOT json_valid(span) OR json_type(span) <> 'ARRAY' THEN 'bad_json'
         WHEN json_array_length(span) <> expected THEN 'wrong_length'
         ELSE 'ok' END AS status,
    span
  FROM c, ws
),
extracted AS (
  SELECT key, status,
    CASE WHEN status = 'ok' THEN list_transform(range(CAST(json_array_length(span) AS BIGINT)),
      lambda i: trim(json_extract_string(span, '$[' || i || ']'), ws.c)) END AS reasons
  FROM x, ws
)"""

CALLOUT_REASON_EXTRACTION = f"""WITH {REASONS_CTE}
SELECT key, status, reasons FROM extracted"""

RESPONSE_TEXT_CLEANING = f"""WITH {WS_CTE}
SELECT substr(key, 9) AS market,
  trim(regexp_replace(regexp_replace(text, '(?s)\\*\\*(.+?)\\*\\*', '\\1', 'g'), '\\\\([!-/:-@\\[-`{{-~])', '\\1', 'g'), ws.c) AS text
FROM model_responses, ws WHERE starts_with(key, 'summary|')"""

CALLOUT_REASONS_ATTACH = (
    "WITH callouts AS (" + USECASE_CALLOUTS + "), reasons AS (" + CALLOUT_REASON_EXTRACTION + ")\n"
    + """SELECT c.medicine, c.page, c.seq, c.use_case, c.metric,
  CASE WHEN r.status = 'ok' THEN coalesce(r.reasons[c.seq], '') ELSE '' END AS reason
FROM callouts c LEFT JOIN reasons r ON r.key = 'callouts|' || c.medicine || '|' || CAST(c.page AS VARCHAR)"""
)

REFERENCE_SQL.update(
    {
        "owner_table_audit": OWNER_TABLE_AUDIT,
        "unrouted_markets": UNROUTED_MARKETS,
        "ingest_audit": INGEST_AUDIT,
        "callout_reason_extraction": CALLOUT_REASON_EXTRACTION,
        "response_text_cleaning": RESPONSE_TEXT_CLEANING,
        "callout_reasons_attach": CALLOUT_REASONS_ATTACH,
    }
)


# ---------------------------------------------------------------- cube, scope and market context

_CUTS = (
    ("overall", ()),
    ("country", ("country",)),
    ("medicine", ("medicine",)),
    ("month", ("month",)),
    ("country_medicine", ("country", "medicine")),
    ("country_month", ("country", "month")),
    ("medicine_usecase", ("medicine", "sugg_name")),
    ("usecase", ("sugg_name",)),
)


def _cut_select(name: str, keys: tuple[str, ...]) -> str:
    cols = ", ".join(f"{k} AS {k}" if k in keys else f"NULL AS {k}" for k in ("country", "medicine", "month", "sugg_name"))
    where = " AND ".join(f"{k} IS NOT NULL" for k in keys) or "TRUE"
    group = f" GROUP BY {', '.join(keys)}" if keys else ""
    return f"SELECT '{name}' AS cut, {cols}, {MEASURES} FROM f WHERE {where}{group}"


KPI_CUBE = f"""{KPI_BASE}
{" UNION ALL ".join(_cut_select(name, keys) for name, keys in _CUTS)}"""

MARKET_SCOPE = f"""WITH {FACTS_CTE}
SELECT guid, country, medicine FROM facts"""

MARKET_CONTEXT = f"""{KPI_BASE}, {kpi_cte("kc", "country")}, {kpi_cte("kcu", "country", "sugg_name")},
{kpi_cte("k", "country", "medicine", "sugg_name")},
fl AS (
  SELECT country, list({{'brand': medicine, 'usecase': sugg_name,
      'metric': CASE WHEN acceptance_rate_total < 0.5 THEN 'low acceptance' WHEN dismissal_rate_total > 0.2 THEN 'dismissal'
                     ELSE 'no action' END,
      'value': CASE WHEN acceptance_rate_total < 0.5 THEN acceptance_rate_total WHEN dismissal_rate_total > 0.2
                    THEN dismissal_rate_total ELSE no_action_rate END,
      'suggestions': total_suggestions}} ORDER BY medicine, sugg_name) AS flagged
  FROM k WHERE acceptance_rate_total < 0.5 OR dismissal_rate_total > 0.2 OR no_action_rate > 0.2 GROUP BY country
),
st AS (
  SELECT country, list({{'brand': medicine, 'usecase': sugg_name, 'acceptance': acceptance_rate_total,
      'suggestions': total_suggestions,
      'tier': CASE WHEN acceptance_rate_total >= 0.8 THEN 'very good' ELSE 'good' END}}
      ORDER BY acceptance_rate_total DESC, medicine, sugg_name) AS strong
  FROM k WHERE total_suggestions >= 50 AND acceptance_rate_total >= 0.7 AND dismissal_rate_total <= 0.2
    AND no_action_rate <= 0.2 GROUP BY country
),
u AS (SELECT country, count(*) AS total_ucs FROM kcu GROUP BY country)
SELECT kc.country, kc.total_suggestions, coalesce(acceptance_rate_total, 0.0) AS acceptance_rate,
  coalesce(dismissal_rate_total, 0.0) AS dismissal_rate, coalesce(no_action_rate, 0.0) AS no_action_rate,
  CAST(coalesce(u.total_ucs, 0) AS BIGINT) AS total_ucs, coalesce(fl.flagged, []) AS flagged, coalesce(st.strong, []) AS strong
FROM kc LEFT JOIN u USING (country) LEFT JOIN fl USING (country) LEFT JOIN st USING (country)"""

REFERENCE_SQL.update({"kpi_cube": KPI_CUBE, "market_scope": MARKET_SCOPE, "market_context": MARKET_CONTEXT})


MARKET_ANOMALY_REPORT = f"""{KPI_BASE},
{kpi_cte("kcm", "country", "month")}, {kpi_cte("kc", "country")}, {kpi_cte("kcmed", "country", "medicine")},
parts AS (
  {_zscore("kcm", MONTHLY, None, 1, "country")} UNION ALL {_zscore("kcm", MARKET_MONTHLY, "country", 2, "country")}
  UNION ALL {_threshold("kc", "country", MARKET_RULES, 3, "country")}
  UNION ALL {_threshold("kcmed", "medicine", MEDICINE_RULES, 4, "country")}
)
SELECT scope, CAST(row_number() OVER (PARTITION BY scope ORDER BY CASE WHEN severity = 'critical' THEN 0 ELSE 1 END,
    metric, dimension, rule, metric_order) AS INTEGER) AS position, {ANOMALY_COLS}
FROM parts"""

REFERENCE_SQL["market_anomaly_report"] = MARKET_ANOMALY_REPORT


MARKET_MONTH_FUNNEL = f"""WITH {FACTS_CTE},
c AS (SELECT country, month, count(*) AS n, sum(is_adhered) AS h, sum(is_accepted) AS a, sum(is_executed) AS e
  FROM facts WHERE country IS NOT NULL AND month IS NOT NULL GROUP BY country, month),
s AS (SELECT country, month, unnest([
  {{'stage_order': 1, 'stage': 'Total Suggestions', 'cnt': n, 'prev': n}}, {{'stage_order': 2, 'stage': 'Adhered', 'cnt': h, 'prev': n}},
  {{'stage_order': 3, 'stage': 'Accepted', 'cnt': a, 'prev': h}}, {{'stage_order': 4, 'stage': 'Executed', 'cnt': e, 'prev': a}}
  ], recursive := true), n FROM c)
SELECT country, month, stage_order, stage, CAST(cnt AS BIGINT) AS count, cnt / n AS pct_of_total,
  coalesce((prev - cnt) / nullif(prev, 0), 0.0) AS drop_off_pct FROM s"""

VERSION_SUPERSESSION_LAG = f"""WITH {PARSED_CTE},
k AS (SELECT l.generated_date, CAST(l.generated_date AS DATE) - CAST(p_sugg_posted_date AS DATE) AS lag,
  EXISTS (SELECT 1 FROM suggestion_versions o WHERE o.guid = l.guid AND o.generated_date < l.generated_date) AS later
  FROM latest l)
SELECT generated_date, count(*) AS kept, count(*) FILTER (later) AS replacing, count(*) FILTER (lag IS NULL) AS undated,
  quantile_disc(lag, 0.5) AS median_days, quantile_disc(lag, 0.95) AS p95_days, quantile_disc(lag, 0.99) AS p99_days,
  max(lag) AS max_days FROM k GROUP BY generated_date"""

RESPONSE_TIME_BY_USECASE = f"""WITH {FACTS_CTE},
a AS (SELECT country, CASE WHEN starts_with(sugg_name, 'CEI') THEN 'CEI' ELSE sugg_name END AS sugg_name,
  CAST(p_sugg_posted_date AS DATE) AS posted, CAST(p_sugg_expiry_date AS DATE) AS expiry,
  CAST(least(p_dismissal_date, p_response_date, p_sugg_completion_date) AS DATE) AS action
  FROM flagged WHERE act = 1 OR comp = 1 OR dis = 1)
SELECT country, sugg_name, count(*) AS adhered, count(action - posted) AS timed,
  quantile_disc(action - posted, 0.5) AS median_days, quantile_disc(action - posted, 0.9) AS p90_days,
  count(*) FILTER (posted IS NOT NULL AND action > expiry) AS after_expiry
FROM a WHERE country IS NOT NULL AND sugg_name IS NOT NULL GROUP BY ALL"""

CUSTOMER_PRESSURE = f"""WITH {FACTS_CTE},
f AS (SELECT *, CAST(sugg_posted_date AS DATE) AS day FROM facts
  WHERE hcp_id IS NOT NULL AND country IS NOT NULL AND sugg_posted_date IS NOT NULL),
r AS (SELECT *, CAST(least(10, count(*) OVER (PARTITION BY hcp_id ORDER BY day
  RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)) AS INTEGER) AS recent_band FROM f)
SELECT country, recent_band, count(*) AS total_suggestions, avg(is_accepted) AS acceptance_rate_total,
  avg(is_dismissed) AS dismissal_rate_total, avg(is_ignored) AS no_action_rate FROM r GROUP BY country, recent_band"""

_BAD_DATE = " OR ".join(f"({null_token_key(c)} IS NOT NULL AND p_{c} IS NULL)" for c in DATE_COLUMNS)
_BAD_FLAG = " OR ".join(
    f"coalesce({strip(c)} <> '' AND TRY_CAST(regexp_extract({strip(c)}, '^[-+.0-9]+$') AS DOUBLE) IS NULL, false)"
    for c in ("actioned_vod__c", "dismissed_vod__c", "marked_as_complete_vod__c", "adopted_vod__c")
)
EXTRACT_DAY_QUALITY = f"""WITH {PARSED_CTE},
q AS (SELECT parsed.generated_date, guid IS NULL AS no_guid, {_BAD_DATE} AS bad_date, {_BAD_FLAG} AS bad_flag,
  t.suggestion_type IS NULL AS untyped, n.code IS NULL AS unknown
  FROM parsed CROSS JOIN ws LEFT JOIN tmap t ON {null_token_key("parsed.metric_group_sk")} = t.metric_sk
  LEFT JOIN market_names n ON n.code = split_part(prod_name, '_', 1)),
d AS (SELECT CAST(unnest(generate_series(min(generated_date), max(generated_date), INTERVAL 1 DAY)) AS DATE) AS generated_date FROM q)
SELECT d.generated_date, count(no_guid) AS rows, count(*) FILTER (no_guid) AS null_guids, count(*) FILTER (bad_date) AS bad_dates,
  count(*) FILTER (bad_flag) AS bad_flags, count(*) FILTER (untyped AND no_guid IS NOT NULL) AS untyped,
  count(*) FILTER (unknown AND no_guid IS NOT NULL) AS unknown_market FROM d LEFT JOIN q USING (generated_date) GROUP BY 1"""

REFERENCE_SQL.update({
    "market_month_funnel": MARKET_MONTH_FUNNEL,
    "version_supersession_lag": VERSION_SUPERSESSION_LAG,
    "response_time_by_usecase": RESPONSE_TIME_BY_USECASE,
    "customer_pressure": CUSTOMER_PRESSURE,
    "extract_day_quality": EXTRACT_DAY_QUALITY,
})


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL returning the same rows."""
    return dict(REFERENCE_SQL)
