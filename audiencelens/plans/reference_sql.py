"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each statement reads the input tables as views named after them and is an
independent restatement of a job's rules, used to test the Spark plans. The
statements share a few expression builders and common table expressions,
composed here as text.
"""

from __future__ import annotations

# Whitespace trimmed from URL keys: ASCII whitespace, 0x1c-0x1f and the
# Unicode space characters.
_WS = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)


def _trim(e: str) -> str:
    return f"regexp_replace({e}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def _clean(col: str) -> str:
    s = f"replace(replace(replace(lower({col}), 'http://', ''), 'https://', ''), 'www.', '')"
    s = f"regexp_replace({s}, '/$', '')"
    return f"nullif({_trim(s)}, '')"


def _root(clean: str) -> str:
    hcp = (
        f"CASE WHEN contains({clean}, 'yervoy') THEN 'yervoy/hcp' "
        f"WHEN contains({clean}, 'cabometyx') THEN 'cabometyx/hcp' "
        f"ELSE split_part({clean}, '.', 1) || '/hcp' END"
    )
    raw = (
        f"CASE WHEN regexp_matches({clean}, '(^|[^a-z])hcp([^a-z]|$)') THEN {hcp} "
        f"ELSE split_part({clean}, '.', 1) END"
    )
    return f"CASE WHEN {clean} IS NOT NULL THEN {_trim(raw)} END"


def _seg(clean: str) -> str:
    return f"CASE WHEN contains({clean}, '/') THEN split_part({clean}, '/', 2) END"


def _quarter(ts: str) -> str:
    d = f"CAST({ts} AS DATE)"
    return (
        f"CASE WHEN {d} < DATE '2017-05-01' THEN 'q1' WHEN {d} < DATE '2017-08-01' THEN 'q2' "
        f"WHEN {d} IS NOT NULL THEN 'q3' END"
    )


def _use_case(cat: str) -> str:
    return (
        f"CASE WHEN {cat} IN ('Publisher', 'Reference Tool', 'Medical Education', "
        f"'Multi-Channel Marketing') THEN 'publications_ed_tools' "
        f"WHEN {cat} IN ('Pharma', 'Med Device') THEN 'pharma_device' "
        f"WHEN {cat} IN ('Professional Social', 'Medical Association', 'Recruiter') "
        f"THEN 'professional_social_media' ELSE 'other' END"
    )


CLEAN = """
clean AS (
  SELECT e.* FROM (SELECT DISTINCT * FROM web_events) e
  WHERE e.dg_id IS NULL OR e.dg_id NOT IN (
    SELECT dg_id FROM visitors WHERE suspected_bot = 'Y' AND dg_id IS NOT NULL)
)"""

EVENT_COLS = "event_id, dg_id, session_id, timestamp, url, host, fragment, machine_fingerprint"
LABELS = "site_category, site_sub_category, disease_category, disease, pharma_firm"

CATEGORIZED = CLEAN + f""",
taxk AS (
  SELECT *, {_root('clean_url')} AS stripped_url, {_seg('clean_url')} AS c_seg
  FROM (SELECT *, {_clean('url')} AS clean_url FROM url_categories)
  WHERE clean_url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY clean_url ORDER BY url_category_id) = 1
),
ek AS (
  SELECT *, {_root('clean_url')} AS stripped_url, {_seg('clean_url')} AS e_seg
  FROM (SELECT *, {_clean('url')} AS clean_url FROM clean)
),
cand AS (
  SELECT ek.event_id, t.url_category_id, t.url AS category_url,
         t.site_category, t.site_sub_category, t.disease_category, t.disease, t.pharma_firm,
         (t.clean_url = ek.clean_url
          OR (ek.e_seg IS NOT NULL AND t.c_seg IS NOT NULL AND t.c_seg = ek.e_seg)) AS is_match
  FROM ek JOIN taxk t ON t.stripped_url = ek.stripped_url
),
kept AS (
  SELECT * FROM cand
  QUALIFY is_match OR NOT bool_or(is_match) OVER (PARTITION BY event_id)
),
categorized AS (
  SELECT ek.event_id, ek.dg_id, ek.session_id, ek.timestamp, ek.url, ek.host, ek.fragment,
         ek.machine_fingerprint, ek.clean_url, ek.stripped_url, k.url_category_id,
         k.category_url, k.site_category, k.site_sub_category, k.disease_category, k.disease,
         k.pharma_firm
  FROM ek LEFT JOIN kept k ON k.event_id = ek.event_id
)"""

SESSIONS = CATEGORIZED + f""",
sess AS (
  SELECT session_id, dg_id, timestamp, url, url_category_id, {LABELS},
         {_use_case('site_category')} AS use_case, {_quarter('timestamp')} AS quarter,
         count(*) OVER (PARTITION BY session_id) AS page_views
  FROM categorized WHERE session_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id
                             ORDER BY event_id, url_category_id NULLS LAST) = 1
),
sessions AS (SELECT * FROM sess WHERE dg_id IN (SELECT dg_id FROM visitors))"""

PERSONAS = SESSIONS + """,
mix AS (
  SELECT dg_id, count(*) AS total_sessions,
         count(*) FILTER (WHERE use_case = 'pharma_device') AS pharma,
         count(*) FILTER (WHERE use_case = 'publications_ed_tools') AS publications,
         count(*) FILTER (WHERE use_case = 'professional_social_media') AS social
  FROM sessions GROUP BY dg_id
),
mix3 AS (
  SELECT *, pharma + publications + social AS total_3d,
         pharma / (pharma + publications + social) AS pharma_pct,
         publications / (pharma + publications + social) AS pubs_pct,
         social / (pharma + publications + social) AS social_pct
  FROM mix WHERE pharma + publications + social > 0
),
personas AS (
  SELECT m.dg_id, v.primary_specialty, total_sessions, pharma, publications, social, total_3d,
         pharma_pct, pubs_pct, social_pct,
         CASE WHEN 2 * social > total_3d THEN 'butterfly'
              WHEN 2 * pharma >= total_3d THEN 'unicorn'
              WHEN 2 * publications >= total_3d THEN 'bookworm' ELSE 'cat?' END AS persona,
         pubs_pct + social_pct / 2 AS ternary_x, social_pct * sqrt(3) / 2 AS ternary_y
  FROM mix3 m LEFT JOIN visitors v ON v.dg_id = m.dg_id
)"""

_DATE_TEXT = _trim("date")
ANONYMOUS = f"""
anon AS (
  SELECT {_root(_clean('domain'))} AS stripped_url,
         CASE WHEN regexp_matches({_DATE_TEXT}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              THEN CAST(try_strptime({_DATE_TEXT}, '%Y-%m-%d') AS DATE) END AS dt,
         sessions
  FROM unknown_traffic WHERE domain IS NOT NULL
),
anonymous_daily AS (
  SELECT stripped_url, dt, sum(sessions) AS unk_sessions FROM anon
  WHERE dt IS NOT NULL AND stripped_url IS NOT NULL GROUP BY stripped_url, dt
)"""

PHARMA_DAILY = CATEGORIZED + "," + ANONYMOUS + f""",
firsts AS (
  SELECT dg_id, session_id, category_url, CAST(timestamp AS DATE) AS dt
  FROM categorized
  WHERE site_category = 'Pharma' AND timestamp IS NOT NULL
    AND dg_id IN (SELECT dg_id FROM visitors)
  QUALIFY row_number() OVER (PARTITION BY dg_id, session_id, category_url ORDER BY event_id) = 1
),
per_site AS (
  SELECT f.category_url, f.dt,
         count(*) FILTER (WHERE v.identity_type = 'AUT') AS authorized_visits,
         count(*) AS identified_visits
  FROM firsts f JOIN visitors v ON v.dg_id = f.dg_id GROUP BY f.category_url, f.dt
),
pharma_daily AS (
  SELECT t.url_category_id, p.dt, t.url, {_root(_clean('t.url'))} AS stripped_url,
         coalesce(t.site_sub_category, '') AS site_sub_category,
         coalesce(t.disease_category, '') AS disease_category,
         coalesce(t.disease, '') AS disease, coalesce(t.pharma_firm, '') AS pharma_firm,
         p.authorized_visits, p.identified_visits
  FROM per_site p JOIN url_categories t ON t.url = p.category_url
),
daily_share AS (
  SELECT d.*, a.unk_sessions, d.identified_visits + a.unk_sessions AS total_visits,
         CASE WHEN d.identified_visits + a.unk_sessions <> 0
              THEN d.authorized_visits / (d.identified_visits + a.unk_sessions) END AS pct_authorized
  FROM pharma_daily d LEFT JOIN anonymous_daily a
    ON a.stripped_url = d.stripped_url AND a.dt = d.dt
),
monthly AS (
  SELECT t.*, m.month, m.authorized_visits, m.identified_visits, m.unk_sessions, m.total_visits,
         CASE WHEN m.total_visits <> 0 THEN m.authorized_visits / m.total_visits END AS pct_authorized
  FROM (SELECT url_category_id, month(dt) AS month, sum(authorized_visits) AS authorized_visits,
               sum(identified_visits) AS identified_visits, sum(unk_sessions) AS unk_sessions,
               sum(total_visits) AS total_visits
        FROM daily_share GROUP BY url_category_id, month(dt)) m
  JOIN url_categories t ON t.url_category_id = m.url_category_id
)"""

SITE_SHARE = CATEGORIZED + """,
site_rows AS (
  SELECT c.category_url AS url, c.disease_category, c.disease, c.pharma_firm, v.identity_type
  FROM categorized c JOIN visitors v ON v.dg_id = c.dg_id
  WHERE c.site_category = 'Pharma'
),
site_share AS (
  SELECT row_number() OVER (ORDER BY url) - 1 AS pharma_id, url,
         coalesce(max(disease_category), '') AS disease_category,
         coalesce(max(disease), '') AS disease, coalesce(max(pharma_firm), '') AS pharma_firm,
         count(*) FILTER (WHERE identity_type = 'AUT') AS authorized_visits,
         count(*) AS total_visits,
         count(*) FILTER (WHERE identity_type = 'AUT') / count(*) AS pct_authorized
  FROM site_rows GROUP BY url
)"""

DAYS = CLEAN + """,
days AS (
  SELECT DISTINCT dg_id, CAST(timestamp AS DATE) AS dt FROM clean
  WHERE timestamp IS NOT NULL AND dg_id IN (SELECT dg_id FROM visitors)
),
end_date AS (SELECT max(CAST(timestamp AS DATE)) AS e FROM clean)"""


FLAGGED = """,
flagged AS (
  SELECT v.*, CASE WHEN v.suspected_bot = 'Y' OR v.npi_number IN (
      SELECT npi_number FROM visitors WHERE npi_number IS NOT NULL
      GROUP BY npi_number HAVING count(*) >= 2) THEN 1 ELSE 0 END AS exclude
  FROM visitors v
)"""


def _band(days30: str, span: str) -> str:
    return (
        f"CASE WHEN {days30} < {span} THEN 'Less than 1 visit a month' "
        f"WHEN {days30} <= 10 * {span} THEN '1-10 times per month' "
        f"ELSE 'More than 10x per month' END"
    )


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


span = "greatest(1, date_diff('day', first_dt, (SELECT e FROM end_date)))"
DROP_BOT_EVENTS = _with(CLEAN, "SELECT * FROM clean")
FLAG_EXCLUDED_VISITORS = _with(FLAGGED.lstrip(",\n"), "SELECT * FROM flagged")
NORMALIZE_URLS = f"""
SELECT source, url, {_clean('url')} AS clean_url, {_root(_clean('url'))} AS stripped_url
FROM (SELECT DISTINCT 'web_events' AS source, url FROM web_events
  UNION SELECT DISTINCT 'url_categories' AS source, url FROM url_categories)
"""
AMBIGUOUS_ROOTS = _with(
    CATEGORIZED,
    "SELECT stripped_url, count(*) AS cnt FROM taxk WHERE stripped_url IS NOT NULL "
    "GROUP BY stripped_url HAVING count(*) >= 2",
)
CATEGORIZE_EVENTS = _with(CATEGORIZED, "SELECT * FROM categorized")
CATEGORY_MATCH_RATE = _with(
    CATEGORIZED,
    "SELECT count(*) AS all_rows, count(url_category_id) AS matched, "
    "CASE WHEN count(*) > 0 THEN count(url_category_id) / count(*) END AS match_rate "
    "FROM categorized",
)
TAG_USE_CASES = _with(CATEGORIZED, f"""
SELECT *, {_use_case('site_category')} AS use_case,
  CASE WHEN site_category = 'Publisher' THEN 'publication_research'
   WHEN site_category IN ('Reference Tool', 'Medical Education', 'Multi-Channel Marketing')
     THEN 'education_tools'
   WHEN site_category IN ('Pharma', 'Med Device') THEN 'pharma'
   WHEN site_category IN ('Professional Social', 'Medical Association', 'Recruiter')
     THEN 'social_professional' ELSE 'other' END AS use_case_four,
  CASE WHEN site_category = 'Publisher' THEN 'Publication Research'
   WHEN site_category IN ('Reference Tool', 'Medical Education', 'Multi-Channel Marketing')
     THEN 'Education/Tools'
   WHEN site_category IN ('Professional Social', 'Medical Association', 'Recruiter')
     THEN 'Professional/Social Media'
   WHEN site_category IN ('Pharma', 'Med Device') THEN
     CASE WHEN {_trim('site_sub_category')} IN ('Branded HCP', 'Branded Consumer') THEN 'Branded Pharma'
          WHEN {_trim('site_sub_category')} IN ('Unbranded HCP', 'Unbranded Consumer') THEN 'Unbranded Pharma'
     END
   ELSE 'Other' END AS use_case_branded
FROM categorized""")
ADD_CALENDAR = f"""
SELECT event_id, timestamp, CAST(timestamp AS DATE) AS dt, hour(timestamp) AS hour,
   isodow(timestamp) - 1 AS weekday, weekofyear(timestamp) AS week, month(timestamp) AS month,
   monthname(timestamp) AS month_name, year(timestamp) AS year, {_quarter('timestamp')} AS quarter
FROM (SELECT DISTINCT * FROM web_events) WHERE timestamp IS NOT NULL
"""
AGGREGATE_SESSIONS = _with(SESSIONS, f"""
SELECT session_id, dg_id, timestamp, url, url_category_id, {LABELS}, use_case, quarter, page_views
FROM sessions""")
USE_CASE_MIX = _with(PERSONAS, """
SELECT dg_id, total_sessions, pharma, publications, social, total_3d, pharma_pct, pubs_pct, social_pct
FROM mix3""")
PERSONA_EXTRACT = _with(PERSONAS, "SELECT * FROM personas")
PERSONA_BOUNDS = _with(PERSONAS, """
SELECT persona, count(*) AS visitors, min(pharma_pct) AS min_pharma_pct, min(pubs_pct) AS min_pubs_pct,
   min(social_pct) AS min_social_pct
FROM personas GROUP BY persona""")
ENGAGEMENT_SEGMENTS = _with(SESSIONS, """
SELECT dg_id, count(*) AS total_sessions, count(DISTINCT use_case) AS number_use_cases,
   CASE WHEN count(DISTINCT use_case) > 1 THEN 1 ELSE 0 END AS multi_use,
   CASE WHEN count(DISTINCT use_case) = 1 THEN min(use_case) END AS sole_use_case,
   CASE WHEN count(*) >= 5 THEN 1 ELSE 0 END AS heavy,
   CASE WHEN count(*) <= 3 THEN 1 ELSE 0 END AS light
FROM sessions GROUP BY dg_id""")
ANONYMOUS_DAILY = _with(ANONYMOUS, "SELECT * FROM anonymous_daily")
ANONYMOUS_TOTALS = f"""
WITH per_root AS (
  SELECT {_root(_clean('domain'))} AS stripped_url, sum(sessions) AS unk_sessions,
     sum(unique_urls) AS unk_unique_urls, sum(pageviews) AS unk_pageviews
  FROM unknown_traffic WHERE domain IS NOT NULL AND {_clean('domain')} IS NOT NULL
  GROUP BY 1
)
SELECT t.url_category_id, t.url, t.site_category, {_root(_clean('t.url'))} AS stripped_url,
   p.unk_sessions, p.unk_unique_urls, p.unk_pageviews
FROM url_categories t LEFT JOIN per_root p ON p.stripped_url = {_root(_clean('t.url'))}
"""
PHARMA_DAILY_ACTIVITY = _with(PHARMA_DAILY, "SELECT * FROM pharma_daily")
DAILY_AUTH_SHARE = _with(PHARMA_DAILY, "SELECT * FROM daily_share")
MONTHLY_AUTH_SHARE_EXTRACT = _with(PHARMA_DAILY, "SELECT * FROM monthly")
OVERALL_AUTH_SHARE = _with(PHARMA_DAILY, """
SELECT sum(authorized_visits) AS authorized_visits, sum(identified_visits) AS identified_visits,
   sum(total_visits) AS total_visits,
   CASE WHEN sum(total_visits) <> 0 THEN sum(authorized_visits) / sum(total_visits) END AS pooled_share,
   avg(authorized_visits / total_visits) FILTER (WHERE total_visits <> 0) AS mean_monthly_share,
   avg(identified_visits / total_visits) FILTER (WHERE total_visits <> 0)
     AS mean_monthly_identified_share
FROM monthly""")
AUTH_SHARE_ROLLUP = _with(PHARMA_DAILY, """
SELECT dimension, value, sum(authorized_visits) AS authorized_visits, sum(total_visits) AS total_visits,
   count(*) AS site_months,
   CASE WHEN sum(total_visits) <> 0 THEN sum(authorized_visits) / sum(total_visits) END AS pct_authorized
FROM (SELECT 'pharma_firm' AS dimension, pharma_firm AS value, * FROM monthly
  UNION ALL SELECT 'disease_category', disease_category, * FROM monthly
  UNION ALL SELECT 'url', url, * FROM monthly)
WHERE value IS NOT NULL GROUP BY dimension, value""")
SITE_AUTH_SHARE = _with(SITE_SHARE, "SELECT * FROM site_share")
LEAVE_ONE_OUT_PEERS = _with(SITE_SHARE, """
SELECT s.url, s.disease_category, count(*) AS peer_sites, sum(p.authorized_visits) AS peer_authorized,
   sum(p.total_visits) AS peer_total,
   sum(p.authorized_visits) / sum(p.total_visits) AS peer_pct_authorized
FROM site_share s JOIN site_share p ON p.disease_category = s.disease_category AND p.url <> s.url
GROUP BY s.url, s.disease_category""")
FLAG_ACTIVITY = _with(CLEAN, """
SELECT v.dg_id, v.professional_designation,
   CASE WHEN v.dg_id IN (SELECT dg_id FROM clean WHERE dg_id IS NOT NULL) THEN 1 ELSE 0 END AS has_event
FROM visitors v""")
VISIT_FREQUENCY = _with(DAYS, f"""
SELECT dg_id, first_dt, active_days, 30.0 * active_days / {span} AS sessions_per_month,
   {_band('30 * active_days', span)} AS frequency_category
FROM (SELECT dg_id, min(dt) AS first_dt, count(*) AS active_days FROM days GROUP BY dg_id)""")
FREQUENCY_BY_QUARTER = _with(DAYS, f"""
SELECT dg_id,
  max(CASE WHEN quarter = 'q1' THEN band END) AS frequency_category_q1,
  max(CASE WHEN quarter = 'q2' THEN band END) AS frequency_category_q2,
  max(CASE WHEN quarter = 'q3' THEN band END) AS frequency_category_q3
FROM (SELECT dg_id, quarter, {_band('30 * active_days', span)} AS band
  FROM (SELECT dg_id, {_quarter('dt')} AS quarter, min(dt) AS first_dt, count(*) AS active_days
        FROM days GROUP BY 1, 2))
GROUP BY dg_id""")
URLS_PER_SESSION = _with(CLEAN, """
SELECT dg_id, count(*) AS sessions, avg(n) AS urls_per_session
FROM (SELECT dg_id, session_id, count(DISTINCT url) AS n FROM clean
  WHERE session_id IS NOT NULL AND dg_id IN (SELECT dg_id FROM visitors)
  GROUP BY dg_id, session_id)
GROUP BY dg_id""")
SELECT_COHORT = _with(CLEAN + FLAGGED, """
SELECT f.dg_id, f.npi_number, f.exclude, coalesce(c.n, 0) AS events
FROM flagged f LEFT JOIN (SELECT dg_id, count(*) AS n FROM clean GROUP BY dg_id) c ON c.dg_id = f.dg_id
WHERE f.exclude = 0""")
SPECIALTY_SHARE = """
SELECT primary_specialty, count(*) AS npis, count(*) / sum(count(*)) OVER () AS share
FROM visitors WHERE npi_number IS NOT NULL AND primary_specialty IS NOT NULL
GROUP BY primary_specialty
"""
cols = ["identity_type", "npi_number", "primary_specialty", "primary_specialty_group",
        "birth_year", "grad_year", "gender", "suspected_bot"]
COLUMN_COMPLETENESS = (
    "SELECT professional_designation, count(*) AS visitors, "
    + ", ".join(f"count({c}) / count(*) AS {c}" for c in cols)
    + " FROM visitors GROUP BY professional_designation"
)
SPECIALTY_UNIVERSE_LOAD = """
SELECT practitioner_type, primary_specialty_group, sum(tagged_individuals) AS tagged_individuals,
   sum(total_universe) AS total_universe
FROM specialty_universe WHERE practitioner_type IS NOT NULL AND primary_specialty_group IS NOT NULL
GROUP BY 1, 2
"""
UNIVERSE_COVERAGE = """
SELECT practitioner_type, sum(tagged_individuals) AS tagged, sum(total_universe) AS total,
   CASE WHEN sum(total_universe) <> 0 THEN sum(tagged_individuals) / sum(total_universe) END AS coverage
FROM specialty_universe WHERE practitioner_type IS NOT NULL AND primary_specialty_group IS NOT NULL
GROUP BY 1
"""
TOP_HOSTS = _with(CLEAN, """
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, host) AS INTEGER) AS rank, host, sessions
FROM (SELECT host, count(DISTINCT session_id) AS sessions FROM clean
  WHERE host IS NOT NULL AND session_id IS NOT NULL GROUP BY host)
ORDER BY sessions DESC, host LIMIT 10""")
PLATFORM_BREAKDOWN = _with(CLEAN, """
SELECT d.platform, count(*) AS page_views, count(DISTINCT c.dg_id) AS visitors
FROM clean c JOIN (SELECT DISTINCT * FROM devices) d ON d.machine_fingerprint = c.machine_fingerprint
GROUP BY d.platform""")
SESSIONS_BY_TIME_SLOT = _with(CLEAN, """
SELECT 'hour' AS slot_kind, hour(timestamp) AS slot, count(DISTINCT session_id) AS sessions
FROM clean WHERE timestamp IS NOT NULL AND session_id IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'weekday', isodow(timestamp) - 1, count(DISTINCT session_id)
FROM clean WHERE timestamp IS NOT NULL AND session_id IS NOT NULL GROUP BY 2""")
SESSIONS_PER_VISITOR_BY_SPECIALTY = _with(CLEAN, """
SELECT v.primary_specialty, count(DISTINCT c.dg_id) AS visitors, count(DISTINCT c.session_id) AS sessions,
   count(DISTINCT c.session_id) / count(DISTINCT c.dg_id) AS sessions_per_visitor
FROM clean c JOIN visitors v ON v.dg_id = c.dg_id
WHERE v.primary_specialty IS NOT NULL GROUP BY v.primary_specialty""")
FIRM_SESSIONS_DAILY = _with(CATEGORIZED, """
SELECT pharma_firm, dt, count(*) AS sessions
FROM (SELECT session_id, pharma_firm, CAST(timestamp AS DATE) AS dt FROM categorized
  WHERE pharma_firm IS NOT NULL AND session_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id
                             ORDER BY event_id, url_category_id NULLS LAST) = 1)
WHERE dt IS NOT NULL GROUP BY pharma_firm, dt""")
VOLUME_RANKING = _with(CLEAN, """
SELECT level, item, n, band, row_number() OVER (PARTITION BY level ORDER BY n DESC, item) AS rank
FROM (SELECT 'session' AS level, session_id AS item, count(*) AS n, NULL AS band FROM clean
  WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1
  UNION ALL
  SELECT 'visitor', dg_id, count(DISTINCT session_id),
         CASE WHEN count(DISTINCT session_id) <= 20 THEN '<=20'
              WHEN count(DISTINCT session_id) <= 200 THEN '21-200' ELSE '>200' END
  FROM clean WHERE dg_id IS NOT NULL GROUP BY dg_id)""")
VALUE_COUNTS = """
SELECT grp, value, n_rows, CAST(rank AS INTEGER) AS rank FROM (
  SELECT CAST(professional_designation AS VARCHAR) AS grp, primary_specialty AS value, count(*) AS n_rows,
     row_number() OVER (PARTITION BY professional_designation ORDER BY count(*) DESC, primary_specialty) AS rank
  FROM visitors WHERE primary_specialty IS NOT NULL GROUP BY professional_designation, primary_specialty)
WHERE rank <= 10
"""
EXPLODE_DISEASES = f"""
SELECT url_category_id, kind,
   list_aggr(list_transform(regexp_extract_all(piece, '(\\p{{L}}+|\\P{{L}}+)'),
                            lambda x: upper(x[1]) || x[2:]), 'string_agg', '') AS label
FROM (
  SELECT url_category_id, kind, {_trim('lower(p)')} AS piece
  FROM (SELECT url_category_id, 'disease_category' AS kind,
           unnest(string_split(replace(disease_category, chr(10), ''), ',')) AS p
    FROM url_categories WHERE disease_category IS NOT NULL
    UNION ALL
    SELECT url_category_id, 'disease', unnest(string_split(replace(disease, chr(10), ''), ','))
    FROM url_categories WHERE disease IS NOT NULL))
WHERE piece <> ''
"""

months = [(m, n) for m, n in enumerate(
    ["february", "march", "april", "may", "june", "july", "august", "september"], start=2)]

def _count_band(n: str) -> str:
    return (f"CASE WHEN {n} < 1 THEN 'Less than 1 visit a month' WHEN {n} <= 10 "
            f"THEN '1-10 times per month' ELSE 'More than 10x per month' END")

month_cols = ", ".join(
    f"{_count_band(f'count(*) FILTER (WHERE month(dt) = {m})')} AS frequency_category_{n}"
    for m, n in months)
quarter_bands = ", ".join(
    f"max(CASE WHEN quarter = '{x}' THEN band END) AS frequency_category_{x}" for x in ("q1", "q2", "q3"))
FREQUENCY_BY_MONTH = _with(DAYS, f"SELECT dg_id, {month_cols} FROM days GROUP BY dg_id")

# Personas come from the cohort's own sessions.
own_personas = PERSONAS.removeprefix(CATEGORIZED).replace(
    "FROM categorized WHERE", "FROM categorized WHERE dg_id IN (SELECT dg_id FROM cohort) AND")
summary = CATEGORIZED + FLAGGED + """,
cohort AS (SELECT * FROM flagged WHERE exclude = 0)""" + own_personas + f""",
cev AS (SELECT * FROM clean WHERE dg_id IN (SELECT dg_id FROM cohort)),
cdays AS (SELECT DISTINCT dg_id, CAST(timestamp AS DATE) AS dt FROM cev WHERE timestamp IS NOT NULL),
end_date AS (SELECT max(CAST(timestamp AS DATE)) AS e FROM clean),
freq AS (
  SELECT dg_id, 30.0 * count(*) / {span.replace('first_dt', 'min(dt)')} AS sessions_per_month,
     {_band('30 * count(*)', span.replace('first_dt', 'min(dt)'))} AS frequency_category,
     {month_cols}
  FROM cdays GROUP BY dg_id
),
qf AS (
  SELECT dg_id, {quarter_bands}
  FROM (SELECT dg_id, quarter, {_band('30 * active_days', span)} AS band
    FROM (SELECT dg_id, {_quarter('dt')} AS quarter, min(dt) AS first_dt, count(*) AS active_days
          FROM cdays GROUP BY 1, 2))
  GROUP BY dg_id
),
ups AS (
  SELECT dg_id, avg(n) AS urls_per_session
  FROM (SELECT dg_id, session_id, count(DISTINCT url) AS n FROM cev
    WHERE session_id IS NOT NULL GROUP BY dg_id, session_id)
  GROUP BY dg_id
),
summary AS (
  SELECT c.dg_id, c.identity_type, c.professional_designation, c.npi_number, c.primary_specialty,
     c.primary_specialty_group, c.birth_year, c.grad_year, c.gender,
     CASE WHEN c.dg_id IN (SELECT dg_id FROM cev) THEN 1 ELSE 0 END AS has_event,
     f.sessions_per_month, u.urls_per_session, f.frequency_category,
     qf.frequency_category_q1, qf.frequency_category_q2, qf.frequency_category_q3,
     {", ".join(f"f.frequency_category_{n}" for _, n in months)},
     p.persona
  FROM cohort c LEFT JOIN freq f ON f.dg_id = c.dg_id LEFT JOIN qf ON qf.dg_id = c.dg_id
  LEFT JOIN ups u ON u.dg_id = c.dg_id LEFT JOIN personas p ON p.dg_id = c.dg_id
)"""
VISITOR_SUMMARY_EXTRACT = _with(summary, "SELECT * FROM summary")
COHORT_OVERVIEW = _with(summary, """
SELECT count(*) AS submitted, count(*) FILTER (WHERE has_event = 1) AS active,
   CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE has_event = 1) / count(*) END AS pct_active,
   count(*) FILTER (WHERE frequency_category = 'Less than 1 visit a month') AS less_than_monthly,
   count(*) FILTER (WHERE frequency_category = '1-10 times per month') AS monthly_1_10,
   count(*) FILTER (WHERE frequency_category = 'More than 10x per month') AS more_than_10,
   CASE WHEN count(*) FILTER (WHERE has_event = 1) > 0 THEN 100.0 *
        count(*) FILTER (WHERE has_event = 1 AND urls_per_session > 1)
        / count(*) FILTER (WHERE has_event = 1) END AS pct_over_one_page,
   avg(urls_per_session) FILTER (WHERE has_event = 1) AS mean_pages
FROM summary""")
SPECIALTY_FREQUENCY = _with(summary, """
, per AS (
  SELECT primary_specialty, count(*) AS active, avg(sessions_per_month) AS mean_sessions_per_month
  FROM summary WHERE has_event = 1 AND primary_specialty IS NOT NULL
  GROUP BY primary_specialty HAVING count(*) >= 10
)
SELECT primary_specialty, active, mean_sessions_per_month,
   CAST(row_number() OVER (ORDER BY active DESC, primary_specialty) AS INTEGER) AS rank_by_active,
   CASE WHEN row_number() OVER (ORDER BY mean_sessions_per_month, primary_specialty) = 1
        THEN 1 ELSE 0 END AS least_active,
   CASE WHEN row_number() OVER (ORDER BY mean_sessions_per_month DESC, primary_specialty) = 1
        THEN 1 ELSE 0 END AS most_active
FROM per""")

FAVORITE_CATEGORY = _with(CATEGORIZED, """
, per AS (
  SELECT dg_id, kind, label, count(DISTINCT session_id) AS sessions FROM (
SELECT dg_id, session_id, 'site_category' AS kind, site_category AS label FROM categorized
UNION ALL SELECT dg_id, session_id, 'disease_category', disease_category FROM categorized)
  WHERE label IS NOT NULL AND session_id IS NOT NULL AND dg_id IN (SELECT dg_id FROM visitors)
  GROUP BY dg_id, kind, label
)
SELECT dg_id, kind, label, sessions FROM per
QUALIFY row_number() OVER (PARTITION BY dg_id, kind ORDER BY sessions DESC, label) = 1""")

CONTENT_BREAKDOWN = _with(SESSIONS, f"""
, rows AS (
  SELECT c.session_id, {_use_case('c.site_category')} AS use_case, c.site_category, c.site_sub_category,
     c.disease_category, v.primary_specialty
  FROM categorized c JOIN visitors v ON v.dg_id = c.dg_id WHERE c.session_id IS NOT NULL
)
SELECT breakdown, label1, label2, count(DISTINCT session_id) AS sessions FROM (
  SELECT 'category_sub' AS breakdown, coalesce(site_category, '') AS label1,
     coalesce(site_sub_category, '') AS label2, session_id FROM rows
  UNION ALL SELECT 'category_disease', coalesce(site_category, ''), coalesce(disease_category, ''), session_id FROM rows
  UNION ALL SELECT 'use_case', use_case, '', session_id FROM rows
  UNION ALL SELECT 'pharma_disease', coalesce(disease_category, ''), '', session_id FROM rows
WHERE site_category = 'Pharma'
  UNION ALL SELECT 'pharma_specialty_disease', coalesce(primary_specialty, ''), coalesce(disease_category, ''),
     session_id FROM rows WHERE site_category = 'Pharma')
GROUP BY breakdown, label1, label2""")

reach = CATEGORIZED + """,
pv AS (
  SELECT DISTINCT category_url, pharma_firm, dg_id, month(timestamp) AS month FROM categorized
  WHERE site_category = 'Pharma' AND timestamp IS NOT NULL AND dg_id IS NOT NULL
),
pvn AS (SELECT pv.*, v.npi_number, v.primary_specialty_group FROM pv JOIN visitors v ON v.dg_id = pv.dg_id),
uni AS (
  SELECT practitioner_type, primary_specialty_group, sum(tagged_individuals) AS tagged_individuals,
     sum(total_universe) AS total_universe
  FROM specialty_universe WHERE practitioner_type IS NOT NULL AND primary_specialty_group IS NOT NULL
  GROUP BY 1, 2
)"""
REACH_BY_SITE_EXTRACT = _with(reach, """
, npis AS (SELECT category_url, primary_specialty_group, month, count(DISTINCT npi_number) AS npis
       FROM pvn GROUP BY 1, 2, 3)
SELECT t.url_category_id, n.primary_specialty_group, u.practitioner_type, n.month, t.url, t.site_category,
   t.pharma_firm, n.npis, u.tagged_individuals, u.total_universe,
   CASE WHEN u.total_universe <> 0 THEN n.npis / u.total_universe END AS pct_universe,
   CASE WHEN u.tagged_individuals <> 0 THEN n.npis / u.tagged_individuals END AS pct_tagged
FROM npis n JOIN url_categories t ON t.url = n.category_url
JOIN uni u ON u.primary_specialty_group = n.primary_specialty_group""")
REACH_BY_FIRM_EXTRACT = _with(reach, """
, npis AS (SELECT pharma_firm, primary_specialty_group, month, count(DISTINCT npi_number) AS npis
       FROM pvn WHERE pharma_firm IS NOT NULL GROUP BY 1, 2, 3)
SELECT n.pharma_firm, n.primary_specialty_group, u.practitioner_type, n.month, n.npis,
   u.tagged_individuals, u.total_universe,
   CASE WHEN u.total_universe <> 0 THEN n.npis / u.total_universe END AS pct_universe,
   CASE WHEN u.tagged_individuals <> 0 THEN n.npis / u.tagged_individuals END AS pct_tagged
FROM npis n JOIN uni u ON u.primary_specialty_group = n.primary_specialty_group""")

bridges = EXPLODE_DISEASES.strip()
DISEASE_AUTH_MONTHLY_EXTRACT = _with(PHARMA_DAILY, f"""
, bridges AS ({bridges}),
j AS (SELECT b.kind, b.label, m.* FROM monthly m JOIN bridges b ON b.url_category_id = m.url_category_id)
SELECT s.kind, s.label, s.month, s.authorized_visits, s.identified_visits, s.unk_sessions, s.total_visits,
   CASE WHEN s.total_visits <> 0 THEN s.authorized_visits / s.total_visits END AS pct_authorized,
   n.num_sites
FROM (SELECT kind, label, month, sum(authorized_visits) AS authorized_visits,
         sum(identified_visits) AS identified_visits, sum(unk_sessions) AS unk_sessions,
         sum(total_visits) AS total_visits FROM j GROUP BY 1, 2, 3) s
JOIN (SELECT kind, label, count(DISTINCT url_category_id) AS num_sites FROM j GROUP BY 1, 2) n
  ON n.kind = s.kind AND n.label = s.label""")

PEER_BENCHMARK_REPORT = _with(SITE_SHARE, f"""
, cats AS (
  SELECT disease_category, count(*) AS n, sum(authorized_visits) AS a, sum(total_visits) AS t
  FROM site_share GROUP BY disease_category HAVING count(*) >= 3
),
terms AS (
  SELECT DISTINCT s.pharma_id, s.url, {_trim('p')} AS term
  FROM site_share s JOIN cats c ON c.disease_category = s.disease_category,
   unnest(string_split(lower(s.disease), ',')) AS x(p)
),
term_stats AS (
  SELECT term, count(*) AS n, sum(p.authorized_visits) AS a, sum(p.total_visits) AS t
  FROM (SELECT DISTINCT term FROM terms WHERE term <> '') d
  JOIN site_share p ON contains(lower(p.disease), d.term)
  GROUP BY term HAVING count(*) >= 3
)
SELECT pharma_id, url, 'main pharma site' AS level, url AS name,
   round(100.0 * authorized_visits / total_visits, 2) AS pct_authorized, NULL::BIGINT AS number_of_sites
FROM site_share
UNION ALL
SELECT s.pharma_id, s.url, 'disease category', s.disease_category,
   CASE WHEN c.t <> 0 THEN round(100.0 * c.a / c.t, 2) END, c.n
FROM site_share s JOIN cats c ON c.disease_category = s.disease_category
UNION ALL
SELECT t.pharma_id, t.url, 'disease', t.term, CASE WHEN s.t <> 0 THEN round(100.0 * s.a / s.t, 2) END, s.n
FROM terms t JOIN term_stats s ON s.term = t.term""")

FIRM_SESSIONS_QUARTERLY = _with(CATEGORIZED, f"""
, credits AS (
  SELECT pharma_firm, {_quarter('CAST(timestamp AS DATE)')} AS quarter FROM categorized
  WHERE pharma_firm IS NOT NULL AND session_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_id, url_category_id NULLS LAST) = 1
),
per AS (
  SELECT pharma_firm, count(*) FILTER (WHERE quarter = 'q1') AS q1_session_count,
     count(*) FILTER (WHERE quarter = 'q2') AS q2_session_count,
     count(*) FILTER (WHERE quarter = 'q3') AS q3_session_count
  FROM credits WHERE quarter IS NOT NULL GROUP BY pharma_firm
)
SELECT * FROM per
UNION ALL SELECT NULL, sum(q1_session_count), sum(q2_session_count), sum(q3_session_count) FROM per""")

ACTIVITY_RATE = _with(CLEAN, """
, act AS (
  SELECT v.professional_designation, v.grad_year,
     CASE WHEN v.dg_id IN (SELECT dg_id FROM clean WHERE dg_id IS NOT NULL) THEN 1 ELSE 0 END AS has_event
  FROM visitors v
)
SELECT 'designation' AS dimension, professional_designation AS value, sum(has_event) AS active,
   count(*) AS visitors, sum(has_event) / count(*) AS rate
FROM act GROUP BY professional_designation
UNION ALL
SELECT 'grad_year', CAST(grad_year AS VARCHAR), sum(has_event), count(*), sum(has_event) / count(*)
FROM act WHERE grad_year > 1950 GROUP BY grad_year""")

DEVICE_TREND = _with(CLEAN, """
, per AS (
  SELECT d.mobile, month(c.timestamp) AS period, c.dg_id, count(DISTINCT c.session_id) AS n
  FROM clean c JOIN (SELECT DISTINCT * FROM devices) d ON d.machine_fingerprint = c.machine_fingerprint
  WHERE c.timestamp IS NOT NULL AND c.dg_id IS NOT NULL AND d.mobile IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT mobile, period, count(*) AS visitors, avg(n) AS mean_sessions FROM per GROUP BY mobile, period""")

late = """
ids AS (SELECT event_id, max(timestamp) AS ts FROM web_events GROUP BY event_id),
runmax AS (SELECT event_id, max(ts) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max FROM ids)"""
EVENT_VALIDATION_REPORT = _with(late, """
SELECT check_name, n_rows FROM (
  SELECT 'repeated_event_id' AS check_name, count(*) - count(DISTINCT event_id) AS n_rows FROM web_events
  UNION ALL SELECT 'null_dg_id', count(*) FILTER (WHERE dg_id IS NULL) FROM web_events
  UNION ALL SELECT 'unlisted_dg_id', count(*) FILTER (WHERE dg_id IS NOT NULL AND dg_id NOT IN (SELECT dg_id FROM visitors)) FROM web_events
  UNION ALL SELECT 'null_session_id', count(*) FILTER (WHERE session_id IS NULL) FROM web_events
  UNION ALL SELECT 'null_timestamp', count(*) FILTER (WHERE timestamp IS NULL) FROM web_events
  UNION ALL SELECT 'late', count(*) FROM web_events w JOIN runmax r ON r.event_id = w.event_id WHERE w.timestamp < r.before_max
  UNION ALL SELECT 'null_url', count(*) FILTER (WHERE url IS NULL) FROM web_events
  UNION ALL SELECT 'empty_url', count(*) FILTER (WHERE url IS NOT NULL AND """ + _clean("url") + """ IS NULL) FROM web_events
  UNION ALL SELECT 'null_fingerprint', count(*) FILTER (WHERE machine_fingerprint IS NULL) FROM web_events
  UNION ALL SELECT 'unknown_fingerprint', count(*) FILTER (WHERE machine_fingerprint IS NOT NULL AND machine_fingerprint NOT IN (SELECT machine_fingerprint FROM devices)) FROM web_events
  UNION ALL SELECT 'bot_rows', count(*) FILTER (WHERE dg_id IN (SELECT dg_id FROM visitors WHERE suspected_bot = 'Y')) FROM web_events
)""")

MIX_BY_SPECIALTY_GROUP = _with(PERSONAS, """
, groups(primary_specialty, clinical_group) AS (VALUES
  ('Internal Medicine (IM)', 'pcp'), ('Family Medicine (FM)', 'pcp'), ('Family Medicine', 'pcp'),
  ('Pediatrics (PD)', 'pcp'), ('Obstetrics & Gynecology (OBG)', 'pcp'), ('Emergency Medicine (EM)', 'pcp'),
  ('General Practice (GP)', 'pcp'), ('Hematology/Oncology (HO)', 'oncology'), ('Medical Oncology (ON)', 'oncology'),
  ('Psychiatry (P)', 'specialist'), ('Cardiovascular Disease (CD)', 'specialist'), ('Dermatology (D)', 'specialist'),
  ('Endocrinology, Diabetes, Metabolism (END)', 'specialist'), ('Neurology (N)', 'specialist'),
  ('Anesthesiology (AN)', 'specialist'), ('General Surgery (GS)', 'specialist'))
SELECT m.dg_id, v.primary_specialty, g.clinical_group, m.pharma_pct, m.pubs_pct, m.social_pct
FROM mix3 m JOIN visitors v ON v.dg_id = m.dg_id JOIN groups g ON g.primary_specialty = v.primary_specialty""")

USE_CASE_VECTORS = _with(SESSIONS, """
SELECT dg_id, count(*) FILTER (WHERE use_case = 'other') AS other,
   count(*) FILTER (WHERE use_case = 'pharma_device') AS pharma_device,
   count(*) FILTER (WHERE use_case = 'professional_social_media') AS professional_social_media,
   count(*) FILTER (WHERE use_case = 'publications_ed_tools') AS publications_ed_tools
FROM sessions GROUP BY dg_id HAVING count(*) >= 5""")

ROTATE_MIX = _with(PERSONAS, """
SELECT dg_id, -sqrt(2) / 2 * (pharma_pct - pubs_pct) AS pharma_pct_rot,
   -sqrt(2) / 2 * cos(atan(sqrt(2))) * (pharma_pct + pubs_pct) + social_pct * sin(atan(sqrt(2))) + 0.408248
     AS pubs_pct_rot,
   sqrt(2) / 2 * sin(atan(sqrt(2))) * (pharma_pct + pubs_pct) + social_pct * cos(atan(sqrt(2))) - 0.57735
     AS social_pct_rot
FROM mix3""")

DESCRIBE_COLUMN = _with(PERSONAS, """
SELECT count(total_sessions) AS n, avg(total_sessions) AS mean, stddev_samp(total_sessions) AS std,
   CAST(min(total_sessions) AS DOUBLE) AS min_value,
   quantile_cont(total_sessions, 0.25) AS p25, quantile_cont(total_sessions, 0.5) AS p50,
   quantile_cont(total_sessions, 0.75) AS p75, CAST(max(total_sessions) AS DOUBLE) AS max_value
FROM personas""")

HISTOGRAM = _with(PERSONAS, """
, b AS (SELECT CAST(min(total_sessions) AS DOUBLE) AS lo, CAST(max(total_sessions) AS DOUBLE) AS hi FROM personas),
binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 0 ELSE least(CAST(floor((total_sessions - b.lo) / ((b.hi - b.lo) / 10.0)) AS INTEGER), 9) END AS bin
  FROM personas, b
)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + g.bin * (b.hi - b.lo) / 10.0 AS lower,
   b.lo + (g.bin + 1) * (b.hi - b.lo) / 10.0 AS upper, coalesce(c.n, 0) AS n_rows
FROM range(10) g(bin) CROSS JOIN b LEFT JOIN (SELECT bin, count(*) AS n FROM binned GROUP BY bin) c ON c.bin = g.bin""")

FIRM_AUDIENCE_PERSONAS = _with(PERSONAS, """
, aud AS (
  SELECT DISTINCT c.pharma_firm, c.dg_id, p.persona FROM categorized c JOIN personas p ON p.dg_id = c.dg_id
  WHERE c.site_category = 'Pharma' AND c.pharma_firm IS NOT NULL
)
SELECT pharma_firm, persona, count(*) AS visitors,
   count(*) / sum(count(*)) OVER (PARTITION BY pharma_firm) AS share
FROM aud GROUP BY pharma_firm, persona""")

SESSION_EXTRACT = _with(PERSONAS, f"""
SELECT s.session_id, s.timestamp, s.dg_id, v.npi_number, v.primary_specialty, v.primary_specialty_group,
   s.site_category, s.site_sub_category, s.disease_category, s.disease, s.pharma_firm, s.use_case,
   s.page_views, p.persona
FROM sessions s JOIN personas p ON p.dg_id = s.dg_id JOIN visitors v ON v.dg_id = s.dg_id""")

COHORT_EVENT_EXTRACT = _with(CATEGORIZED + FLAGGED, """
SELECT c.event_id, c.url_category_id, c.dg_id, c.session_id, c.timestamp, c.url, f.npi_number,
   f.primary_specialty, f.professional_designation, c.site_category, c.site_sub_category,
   c.disease_category, c.disease, c.pharma_firm,
   CASE WHEN f.identity_type = 'AUT' THEN 1 ELSE 0 END AS authorized
FROM categorized c JOIN flagged f ON f.dg_id = c.dg_id WHERE f.exclude = 0""")

PEER_BENCHMARK_MONTHLY_REPORT = _with(PHARMA_DAILY, f"""
, bridges AS ({bridges}),
pm AS (SELECT * FROM monthly WHERE site_category = 'Pharma'),
sizes AS (SELECT kind, label, count(*) AS num_sites FROM bridges GROUP BY kind, label HAVING count(*) >= 4),
bearing AS (SELECT b.url_category_id, b.kind, b.label FROM bridges b
        JOIN sizes z ON z.kind = b.kind AND z.label = b.label),
pooled AS (SELECT b.kind, b.label, p.month, sum(p.authorized_visits) AS a, sum(p.total_visits) AS t
       FROM pm p JOIN bearing b ON b.url_category_id = p.url_category_id GROUP BY 1, 2, 3),
sites AS (SELECT DISTINCT url_category_id, url, pharma_firm FROM pm)
SELECT url_category_id, 'site' AS level, NULL::VARCHAR AS label, month, url AS pharma_site, pharma_firm,
   authorized_visits, total_visits, pct_authorized, NULL::BIGINT AS num_sites
FROM pm
UNION ALL
SELECT s.url_category_id, b.kind, b.label, po.month, s.url, s.pharma_firm, po.a, po.t,
   CASE WHEN po.t <> 0 THEN po.a / po.t END, z.num_sites
FROM sites s JOIN (SELECT DISTINCT * FROM bearing) b ON b.url_category_id = s.url_category_id
JOIN pooled po ON po.kind = b.kind AND po.label = b.label
JOIN sizes z ON z.kind = b.kind AND z.label = b.label""")

TARGET_LIST_ENGAGEMENT = _with(PERSONAS, """
, lists AS (SELECT DISTINCT list_name, npi_number FROM target_npis WHERE npi_number IS NOT NULL),
names AS (SELECT DISTINCT list_name FROM target_npis),
listed AS (SELECT list_name, count(*) AS listed_npis FROM lists GROUP BY list_name),
matched AS (SELECT DISTINCT l.list_name, v.dg_id FROM lists l JOIN visitors v ON v.npi_number = l.npi_number),
per_visitor AS (SELECT dg_id, count(*) AS n, count(*) FILTER (WHERE use_case = 'pharma_device') AS np
            FROM sessions GROUP BY dg_id),
agg AS (
  SELECT m.list_name, count(*) AS matched_visitors,
     count(*) FILTER (WHERE m.dg_id IN (SELECT dg_id FROM clean WHERE dg_id IS NOT NULL)) AS active_visitors,
     coalesce(sum(pv.n), 0) AS sessions, coalesce(sum(pv.np), 0) AS pharma_sessions,
     count(*) FILTER (WHERE p.persona = 'unicorn') AS unicorn,
     count(*) FILTER (WHERE p.persona = 'bookworm') AS bookworm,
     count(*) FILTER (WHERE p.persona = 'butterfly') AS butterfly,
     count(*) FILTER (WHERE p.persona = 'cat?') AS cat
  FROM matched m LEFT JOIN per_visitor pv ON pv.dg_id = m.dg_id LEFT JOIN personas p ON p.dg_id = m.dg_id
  GROUP BY m.list_name
)
SELECT n.list_name, coalesce(l.listed_npis, 0) AS listed_npis, coalesce(a.matched_visitors, 0) AS matched_visitors,
   coalesce(a.active_visitors, 0) AS active_visitors,
   CASE WHEN coalesce(a.matched_visitors, 0) > 0 THEN a.active_visitors / a.matched_visitors END AS pct_active,
   coalesce(a.sessions, 0) AS sessions, coalesce(a.pharma_sessions, 0) AS pharma_sessions,
   coalesce(a.unicorn, 0) AS unicorn, coalesce(a.bookworm, 0) AS bookworm,
   coalesce(a.butterfly, 0) AS butterfly, coalesce(a.cat, 0) AS cat
FROM names n LEFT JOIN listed l ON l.list_name = n.list_name LEFT JOIN agg a ON a.list_name = n.list_name""")

VISITOR_INTEREST_EXTRACT = _with(CATEGORIZED + DAYS.replace(CLEAN, "", 1), f"""
, freq AS (
  SELECT dg_id, 30.0 * active_days / {span} AS sessions_per_month,
     {_band('30 * active_days', span)} AS frequency_category
  FROM (SELECT dg_id, min(dt) AS first_dt, count(*) AS active_days FROM days GROUP BY dg_id)
),
ups AS (
  SELECT dg_id, avg(n) AS urls_per_session
  FROM (SELECT dg_id, session_id, count(DISTINCT url) AS n FROM clean
    WHERE session_id IS NOT NULL AND dg_id IN (SELECT dg_id FROM visitors) GROUP BY dg_id, session_id)
  GROUP BY dg_id
),
fav AS (
  SELECT dg_id, kind, label FROM (
SELECT dg_id, kind, label, count(DISTINCT session_id) AS sessions FROM (
  SELECT dg_id, session_id, 'site_category' AS kind, site_category AS label FROM categorized
  UNION ALL SELECT dg_id, session_id, 'disease_category', disease_category FROM categorized)
WHERE label IS NOT NULL AND session_id IS NOT NULL AND dg_id IN (SELECT dg_id FROM visitors)
GROUP BY dg_id, kind, label)
  QUALIFY row_number() OVER (PARTITION BY dg_id, kind ORDER BY sessions DESC, label) = 1
)
SELECT f.dg_id, v.npi_number, v.primary_specialty, f.sessions_per_month, f.frequency_category,
   u.urls_per_session, s.label AS favorite_site_category, d.label AS favorite_disease_category
FROM freq f JOIN ups u ON u.dg_id = f.dg_id
JOIN fav s ON s.dg_id = f.dg_id AND s.kind = 'site_category'
JOIN fav d ON d.dg_id = f.dg_id AND d.kind = 'disease_category'
JOIN visitors v ON v.dg_id = f.dg_id""")

DESCRIBE_DATES = _with(CLEAN, """
SELECT min(CAST(timestamp AS DATE)) AS first_dt, max(CAST(timestamp AS DATE)) AS last_dt,
   CAST(min(CAST(timestamp AS DATE)) + INTERVAL 90 DAY AS DATE) AS dt_90
FROM clean""")

LOOKUP_ROWS = _with(CATEGORIZED, f"""
, top AS (SELECT dg_id FROM clean WHERE dg_id IS NOT NULL GROUP BY dg_id ORDER BY count(*) DESC, dg_id LIMIT 1)
SELECT event_id, dg_id, session_id, timestamp, url, site_category, {_use_case('site_category')} AS use_case
FROM categorized WHERE dg_id = (SELECT dg_id FROM top)""")

ENGAGEMENT_SEGMENT_SHARES = _with(SESSIONS, """
, seg AS (
  SELECT dg_id, CASE WHEN count(DISTINCT use_case) > 1 THEN 1 ELSE 0 END AS multi_use,
     CASE WHEN count(*) >= 5 THEN 1 ELSE 0 END AS heavy, CASE WHEN count(*) <= 3 THEN 1 ELSE 0 END AS light
  FROM sessions GROUP BY dg_id
)
SELECT count(*) AS visitors, avg(multi_use) AS multi_use_share, avg(1 - multi_use) AS single_use_share,
   avg(heavy) AS heavy_share, avg(light) AS light_share
FROM seg""")

EXACT_URL_MATCH_RATE = _with(CLEAN, """
, keys AS (SELECT DISTINCT replace(url, 'http://', '') AS url FROM url_categories WHERE url IS NOT NULL)
SELECT count(*) AS all_rows, count(k.url) AS matched,
   CASE WHEN count(*) > 0 THEN count(k.url) / count(*) END AS match_rate
FROM clean c LEFT JOIN keys k ON k.url = c.url""")
SITE_AUTH_SHARE_BY_ROOT = _with(CATEGORIZED, """
SELECT c.stripped_url, count(*) FILTER (WHERE v.identity_type = 'AUT') AS authorized_visits,
   count(*) AS total_visits, count(*) FILTER (WHERE v.identity_type = 'AUT') / count(*) AS pct_authorized
FROM categorized c JOIN visitors v ON v.dg_id = c.dg_id
WHERE c.site_category = 'Pharma' GROUP BY c.stripped_url""")

# Stored tables and streams end equal to the batch products over the same rows.
EVENT_INGEST = "SELECT DISTINCT * FROM web_events\n"
VISITOR_UPSERT = "SELECT * FROM visitors\n"
CATEGORIZED_EVENTS_UPSERT = CATEGORIZE_EVENTS
STREAM_CATEGORIZE_EVENTS = CATEGORIZE_EVENTS
STREAM_FIRM_SESSIONS_DAILY = FIRM_SESSIONS_DAILY
STREAM_PHARMA_DAILY_ACTIVITY = _with(PHARMA_DAILY, """
SELECT url_category_id, dt, authorized_visits, identified_visits FROM pharma_daily""")
STREAM_SESSION_ROLLUP = _with(CLEAN, """
, firsts AS (
  SELECT session_id, dg_id FROM clean WHERE session_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_id) = 1
)
SELECT c.session_id, any_value(f.dg_id) AS dg_id, min(c.event_id) AS first_event_id,
   min(c.timestamp) AS first_ts, max(c.timestamp) AS last_ts, count(*) AS page_views,
   count(DISTINCT c.url) AS distinct_urls
FROM clean c JOIN firsts f ON f.session_id = c.session_id GROUP BY c.session_id""")

VISITOR_SUMMARY_BY_LIST = "WITH " + CATEGORIZED.strip() + """,
members AS (
  SELECT DISTINCT t.list_name, v.* FROM target_npis t JOIN visitors v ON v.npi_number = t.npi_number
)""" + DAYS.removeprefix(CLEAN) + f""",
freq AS (
  SELECT dg_id, 30.0 * count(*) / {span.replace('first_dt', 'min(dt)')} AS sessions_per_month,
         {_band('30 * count(*)', span.replace('first_dt', 'min(dt)'))} AS frequency_category,
         {month_cols}
  FROM days GROUP BY dg_id
),
qf AS (
  SELECT dg_id, {quarter_bands}
  FROM (SELECT dg_id, quarter, {_band('30 * active_days', span)} AS band
        FROM (SELECT dg_id, {_quarter('dt')} AS quarter, min(dt) AS first_dt, count(*) AS active_days
              FROM days GROUP BY 1, 2))
  GROUP BY dg_id
),
ups AS (
  SELECT dg_id, avg(n) AS urls_per_session
  FROM (SELECT dg_id, session_id, count(DISTINCT url) AS n FROM clean
        WHERE session_id IS NOT NULL GROUP BY dg_id, session_id)
  GROUP BY dg_id
),
own AS (
  SELECT m.list_name, c.dg_id, {_use_case('c.site_category')} AS use_case
  FROM categorized c JOIN members m ON m.dg_id = c.dg_id WHERE c.session_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m.list_name, c.session_id
                             ORDER BY c.event_id, c.url_category_id NULLS LAST) = 1
),
mix AS (
  SELECT list_name, dg_id, count(*) FILTER (WHERE use_case = 'pharma_device') AS pharma,
         count(*) FILTER (WHERE use_case = 'publications_ed_tools') AS pubs,
         count(*) FILTER (WHERE use_case = 'professional_social_media') AS social
  FROM own GROUP BY list_name, dg_id
)
SELECT m.list_name, m.dg_id, m.identity_type, m.professional_designation, m.npi_number, m.primary_specialty,
       m.primary_specialty_group, m.birth_year, m.grad_year, m.gender,
       CASE WHEN m.dg_id IN (SELECT dg_id FROM clean WHERE dg_id IS NOT NULL) THEN 1 ELSE 0 END AS has_event,
       f.sessions_per_month, u.urls_per_session, f.frequency_category,
       qf.frequency_category_q1, qf.frequency_category_q2, qf.frequency_category_q3,
       {", ".join(f"f.frequency_category_{n}" for _, n in months)},
       CASE WHEN x.pharma + x.pubs + x.social = 0 THEN NULL
            WHEN 2 * x.social > x.pharma + x.pubs + x.social THEN 'butterfly'
            WHEN 2 * x.pharma >= x.pharma + x.pubs + x.social THEN 'unicorn'
            WHEN 2 * x.pubs >= x.pharma + x.pubs + x.social THEN 'bookworm'
            WHEN x.pharma IS NOT NULL THEN 'cat?' END AS persona
FROM members m LEFT JOIN freq f ON f.dg_id = m.dg_id LEFT JOIN qf ON qf.dg_id = m.dg_id
LEFT JOIN ups u ON u.dg_id = m.dg_id LEFT JOIN mix x ON x.dg_id = m.dg_id AND x.list_name = m.list_name"""

_SIDES = " UNION ALL ".join(
    f"SELECT '{side}' AS side, {_clean(url)} AS clean_url, '{name}' AS col, coalesce('=' || {col}, 'null') AS v FROM {table}"
    for table, side, url, cols in (
        ("url_categories", "old", "url", ("site_category", "site_sub_category", "disease_category", "disease")),
        ("taxonomy_revision", "new", "site", ("category", "sub_category", "disease_category", "disease")))
    for name, col in zip(("site_category", "site_sub_category", "disease_category", "disease"), cols))
TAXONOMY_CHANGE_IMPACT = _with(CATEGORIZED, f"""
, labels AS (SELECT DISTINCT * FROM ({_SIDES}) WHERE clean_url IS NOT NULL),
lone AS (SELECT clean_url, col, v FROM labels GROUP BY ALL HAVING count(*) = 1),
sites AS (
  SELECT clean_url, bool_or(side = 'old') AS was, bool_or(side = 'new') AS now FROM labels GROUP BY clean_url
),
diffs AS (
  SELECT clean_url, string_agg(col, ',' ORDER BY list_position(
    ['site_category', 'site_sub_category', 'disease_category', 'disease'], col)) AS cols
  FROM (SELECT DISTINCT clean_url, col FROM lone) GROUP BY clean_url
),
traffic AS (SELECT stripped_url, count(*) AS n, count(DISTINCT session_id) AS s FROM ek GROUP BY stripped_url)
SELECT s.clean_url,
       CASE WHEN NOT was THEN 'added' WHEN NOT now THEN 'removed' WHEN d.cols IS NOT NULL THEN 'relabeled'
            ELSE 'unchanged' END AS change,
       CASE WHEN was AND now THEN d.cols END AS changed_columns,
       coalesce(t.n, 0) AS page_views, coalesce(t.s, 0) AS sessions
FROM sites s LEFT JOIN diffs d ON d.clean_url = s.clean_url
LEFT JOIN traffic t ON t.stripped_url = {_root('s.clean_url')}""")

_SITE = _trim("regexp_replace(clean_url, '(?s)[/?#].*', '')")
TAXONOMY_GAP_REPORT = _with(CATEGORIZED, f"""
, known AS (SELECT DISTINCT stripped_url FROM taxk WHERE stripped_url IS NOT NULL),
views AS (
  SELECT {_SITE} AS site, count(*) AS n, count(DISTINCT session_id) AS s, count(DISTINCT dg_id) AS v
  FROM ek WHERE stripped_url IS NOT NULL AND stripped_url NOT IN (SELECT * FROM known) GROUP BY 1
),
anon AS (
  SELECT {_SITE} AS site, sum(sessions) AS a FROM (SELECT {_clean('domain')} AS clean_url, sessions FROM unknown_traffic)
  WHERE clean_url IS NOT NULL AND {_root('clean_url')} NOT IN (SELECT * FROM known) GROUP BY 1
)
SELECT coalesce(v.site, a.site) AS site, coalesce(v.n, 0) AS page_views, coalesce(v.s, 0) AS sessions,
       coalesce(v.v, 0) AS visitors, coalesce(a.a, 0) AS anonymous_sessions
FROM views v FULL JOIN anon a ON a.site = v.site""")

SITE_LOOKUP = """
SELECT 'taxonomy' AS source, url_category_id, url AS site, NULL::BIGINT AS sessions FROM url_categories
WHERE contains(url, 'hcp') OR contains(disease_category, 'hcp') OR contains(disease, 'hcp') OR contains(pharma_firm, 'hcp')
UNION ALL
SELECT 'page_views', NULL, host, count(DISTINCT session_id) FROM web_events WHERE contains(host, 'hcp') GROUP BY host
UNION ALL
SELECT 'anonymous', NULL, domain, sum(sessions) FROM unknown_traffic WHERE contains(domain, 'hcp') GROUP BY domain"""

PHARMA_TRAFFIC_SOURCES = _with(CATEGORIZED, """
, labeled AS (
  SELECT session_id, dg_id, timestamp, event_id, site_category,
         CASE WHEN site_category = 'Pharma' THEN pharma_firm END AS firm
  FROM categorized WHERE session_id IS NOT NULL AND timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY url_category_id) = 1
),
steps AS (
  SELECT *, lag(event_id) OVER w AS prior, lag(firm) OVER w AS prior_firm, lag(site_category) OVER w AS prior_category
  FROM labeled WINDOW w AS (PARTITION BY session_id ORDER BY timestamp, event_id)
)
SELECT firm AS pharma_firm,
       CASE WHEN prior IS NULL THEN 'session start' ELSE coalesce(prior_category, 'uncategorized') END AS source,
       count(*) AS arrivals, count(DISTINCT session_id) AS sessions, count(DISTINCT dg_id) AS visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY firm) AS share
FROM steps WHERE firm IS NOT NULL AND firm IS DISTINCT FROM prior_firm GROUP BY 1, 2""")

FIRM_AUDIENCE_OVERLAP = _with(CATEGORIZED, """
, audience AS (
  SELECT DISTINCT c.pharma_firm AS firm, v.npi_number FROM categorized c JOIN visitors v ON v.dg_id = c.dg_id
  WHERE c.site_category = 'Pharma' AND c.pharma_firm IS NOT NULL AND v.npi_number IS NOT NULL
),
sizes AS (SELECT firm, count(*) AS n FROM audience GROUP BY firm),
pairs AS (
  SELECT a.firm AS firm_a, b.firm AS firm_b, count(*) AS n FROM audience a JOIN audience b
  ON b.npi_number = a.npi_number AND b.firm > a.firm GROUP BY 1, 2
)
SELECT firm_a, firm_b, a.n AS npis_a, b.n AS npis_b, p.n AS npis_both, p.n / a.n AS share_a, p.n / b.n AS share_b
FROM pairs p JOIN sizes a ON a.firm = firm_a JOIN sizes b ON b.firm = firm_b""")

SESSION_USE_CASE_REPORT = _with(SESSIONS, f"""
, tagged AS ({TAG_USE_CASES[TAG_USE_CASES.rindex("SELECT *, CASE"):].strip()}),
used AS (
  SELECT 'three' AS scheme, session_id, use_case AS label FROM tagged
  UNION ALL SELECT 'four', session_id, use_case_four FROM tagged
  UNION ALL SELECT 'branded', session_id, use_case_branded FROM tagged
),
sets AS (
  SELECT scheme, session_id, string_agg(DISTINCT label, ' + ' ORDER BY label) FILTER (WHERE lower(label) <> 'other') AS named,
         count(DISTINCT label) FILTER (WHERE lower(label) <> 'other') AS n
  FROM used GROUP BY scheme, session_id
)
SELECT u.scheme, coalesce(u.named, 'other') AS use_cases, CAST(u.n AS INTEGER) AS n_use_cases, count(*) AS sessions,
       count(DISTINCT s.dg_id) AS visitors, sum(s.page_views) AS page_views,
       count(*) / sum(count(*)) OVER (PARTITION BY u.scheme) AS share
FROM sets u JOIN sessions s ON s.session_id = u.session_id GROUP BY 1, 2, 3""")

AUTH_SHARE_TREND = _with(PHARMA_DAILY, """,
trend AS (
  SELECT url_category_id, CAST(date_trunc('month', dt) AS DATE) AS month, sum(authorized_visits) AS authorized_visits,
         sum(identified_visits) AS identified_visits, sum(coalesce(unk_sessions, 0)) AS unk_sessions,
         sum(identified_visits + coalesce(unk_sessions, 0)) AS total_visits
  FROM daily_share GROUP BY ALL
),
shares AS (SELECT *, authorized_visits / nullif(total_visits, 0) AS pct_authorized FROM trend)
SELECT s.url_category_id, s.month, t.url, t.pharma_firm, s.authorized_visits, s.identified_visits, s.unk_sessions,
       s.total_visits, s.pct_authorized, b.pct_authorized AS pct_before
FROM shares s JOIN url_categories t ON t.url_category_id = s.url_category_id
LEFT JOIN shares b ON b.url_category_id = s.url_category_id AND b.month = s.month - INTERVAL 1 MONTH""")

AUDIENCE_RETENTION = _with(CATEGORIZED, """,
reached AS (
  SELECT DISTINCT c.pharma_firm, v.npi_number, CAST(date_trunc('month', c.timestamp) AS DATE) AS month
  FROM categorized c JOIN visitors v ON v.dg_id = c.dg_id
  WHERE c.site_category = 'Pharma' AND c.pharma_firm IS NOT NULL AND v.npi_number IS NOT NULL AND c.timestamp IS NOT NULL
),
months AS (SELECT DISTINCT CAST(date_trunc('month', timestamp) AS DATE) AS month FROM clean WHERE timestamp IS NOT NULL)
SELECT r.pharma_firm, r.month, m.month AS later_month, count(*) AS npis, count(a.npi_number) AS npis_again,
       count(a.npi_number) / count(*) AS share
FROM reached r JOIN months m ON m.month > r.month
LEFT JOIN reached a ON a.pharma_firm = r.pharma_firm AND a.npi_number = r.npi_number AND a.month = m.month
GROUP BY r.pharma_firm, r.month, m.month""")

PERSONA_SHIFT = _with(SESSIONS, """,
counts AS (
  SELECT dg_id, quarter, count(*) FILTER (WHERE use_case = 'pharma_device') AS pharma,
         count(*) FILTER (WHERE use_case = 'publications_ed_tools') AS pubs,
         count(*) FILTER (WHERE use_case = 'professional_social_media') AS social
  FROM sessions WHERE quarter IS NOT NULL GROUP BY ALL
),
labels AS (
  SELECT dg_id, quarter, CASE WHEN 2 * social > pharma + pubs + social THEN 'butterfly'
         WHEN 2 * pharma >= pharma + pubs + social THEN 'unicorn'
         WHEN 2 * pubs >= pharma + pubs + social THEN 'bookworm' ELSE 'cat?' END AS persona
  FROM counts WHERE pharma + pubs + social > 0
),
people AS (SELECT DISTINCT dg_id FROM labels),
moves AS (
  SELECT q.a AS from_quarter, coalesce(f.persona, 'none') AS from_persona, coalesce(t.persona, 'none') AS to_persona
  FROM people p, (VALUES ('q1', 'q2'), ('q2', 'q3')) q(a, b)
  LEFT JOIN labels f ON f.dg_id = p.dg_id AND f.quarter = q.a
  LEFT JOIN labels t ON t.dg_id = p.dg_id AND t.quarter = q.b
  WHERE f.persona IS NOT NULL OR t.persona IS NOT NULL
)
SELECT from_quarter, from_persona, to_persona, count(*) AS visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY from_quarter, from_persona) AS share
FROM moves GROUP BY from_quarter, from_persona, to_persona""")

# The labels of each taxonomy row, once each.
_SITE_LABELS = f""",
site_labels AS (
  SELECT DISTINCT url_category_id, kind, label FROM ({EXPLODE_DISEASES}) WHERE kind = 'disease_category'
  UNION ALL SELECT url_category_id, 'site_category', site_category FROM url_categories WHERE site_category IS NOT NULL
)"""

CONTENT_BY_FREQUENCY = _with(CATEGORIZED + DAYS.replace(CLEAN, "", 1) + _SITE_LABELS, f""",
freq AS (
  SELECT dg_id, {_band('30 * n', span)} AS frequency_category
  FROM (SELECT dg_id, min(dt) AS first_dt, count(*) AS n FROM days GROUP BY dg_id)
)
SELECT frequency_category, kind, label, count(DISTINCT c.dg_id) AS visitors, count(DISTINCT c.session_id) AS sessions,
       count(DISTINCT c.dg_id) / any_value(b.size) AS share_of_band
FROM categorized c JOIN freq USING (dg_id) JOIN site_labels l ON l.url_category_id = c.url_category_id
JOIN (SELECT frequency_category, count(*) AS size FROM freq GROUP BY 1) b USING (frequency_category)
GROUP BY frequency_category, kind, label""")

TARGET_LOOKALIKES = _with(CATEGORIZED + FLAGGED + _SITE_LABELS, """,
interests AS (
  SELECT c.dg_id, l.label, count(DISTINCT c.session_id) AS n FROM categorized c
  JOIN site_labels l ON l.url_category_id = c.url_category_id AND l.kind = 'disease_category'
  WHERE c.session_id IS NOT NULL AND c.dg_id IS NOT NULL GROUP BY ALL
),
scaled AS (SELECT i.*, n / sqrt(sum(n * n) OVER (PARTITION BY dg_id)) AS w, f.npi_number, f.exclude
           FROM interests i JOIN flagged f USING (dg_id) WHERE f.npi_number IS NOT NULL),
lists AS (SELECT DISTINCT list_name, npi_number FROM target_npis WHERE npi_number IS NOT NULL),
profile AS (SELECT list_name, label, sum(w) AS p FROM scaled JOIN lists USING (npi_number) GROUP BY ALL),
unit AS (SELECT list_name, label, p / sqrt(sum(p * p) OVER (PARTITION BY list_name)) AS p FROM profile)
SELECT n.list_name, s.dg_id, s.npi_number, least(coalesce(sum(s.w * u.p), 0), 1) AS similarity
FROM scaled s, (SELECT DISTINCT list_name FROM profile) n
LEFT JOIN unit u ON u.list_name = n.list_name AND u.label = s.label
WHERE s.exclude = 0 AND NOT EXISTS (SELECT 1 FROM lists l WHERE l.list_name = n.list_name AND l.npi_number = s.npi_number)
GROUP BY ALL""")


VISITOR_ERASURE = """
WITH asked AS (SELECT DISTINCT npi_number FROM target_npis WHERE list_name = 'oncology_targets' AND npi_number IS NOT NULL),
gone AS (SELECT DISTINCT dg_id FROM visitors WHERE npi_number IN (SELECT * FROM asked) AND dg_id IS NOT NULL),
lone AS (
  SELECT machine_fingerprint FROM web_events WHERE machine_fingerprint IS NOT NULL GROUP BY 1
  HAVING bool_and(coalesce(dg_id IN (SELECT * FROM gone), false))
),
counts AS (
  SELECT 'visitors' AS table_name, npi_number IN (SELECT * FROM asked) AS hit FROM visitors
  UNION ALL SELECT 'target_npis', npi_number IN (SELECT * FROM asked) FROM target_npis
  UNION ALL SELECT 'web_events', dg_id IN (SELECT * FROM gone) FROM web_events
  UNION ALL SELECT 'devices', machine_fingerprint IN (SELECT * FROM lone) FROM devices
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE hit) AS rows_removed,
       count(*) - count(*) FILTER (WHERE hit) AS rows_left FROM counts GROUP BY 1"""

LINKED_VISITORS = """
WITH RECURSIVE """ + CLEAN.strip() + """,
hubs AS (
  SELECT DISTINCT e.dg_id, 'd' || machine_fingerprint AS hub FROM clean e JOIN visitors USING (dg_id) WHERE trim(machine_fingerprint) <> ''
  UNION ALL SELECT dg_id, 'n' || npi_number FROM visitors WHERE npi_number IS NOT NULL
),
links AS (SELECT DISTINCT a.dg_id AS a, b.dg_id AS b FROM hubs a JOIN hubs b USING (hub) WHERE a.dg_id <> b.dg_id),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
groups AS (SELECT a AS dg_id, least(a, min(b)) AS group_id FROM reached GROUP BY a)
SELECT g.dg_id, group_id, s.n AS group_size, s.npis AS group_npis
FROM groups g JOIN (SELECT group_id, count(*) AS n, count(DISTINCT npi_number) AS npis FROM groups JOIN visitors USING (dg_id)
                    GROUP BY group_id) s USING (group_id)"""


def reference_sql() -> dict[str, str]:
    """Name of each job with reference SQL, and its statement."""
    return {
        "activity_rate": ACTIVITY_RATE,
        "add_calendar": ADD_CALENDAR,
        "aggregate_sessions": AGGREGATE_SESSIONS,
        "ambiguous_roots": AMBIGUOUS_ROOTS,
        "anonymous_daily": ANONYMOUS_DAILY,
        "anonymous_totals": ANONYMOUS_TOTALS,
        "audience_retention": AUDIENCE_RETENTION,
        "auth_share_rollup": AUTH_SHARE_ROLLUP,
        "auth_share_trend": AUTH_SHARE_TREND,
        "categorize_events": CATEGORIZE_EVENTS,
        "categorized_events_upsert": CATEGORIZED_EVENTS_UPSERT,
        "category_match_rate": CATEGORY_MATCH_RATE,
        "cohort_event_extract": COHORT_EVENT_EXTRACT,
        "cohort_overview": COHORT_OVERVIEW,
        "column_completeness": COLUMN_COMPLETENESS,
        "content_breakdown": CONTENT_BREAKDOWN,
        "content_by_frequency": CONTENT_BY_FREQUENCY,
        "daily_auth_share": DAILY_AUTH_SHARE,
        "describe_column": DESCRIBE_COLUMN,
        "describe_dates": DESCRIBE_DATES,
        "device_trend": DEVICE_TREND,
        "disease_auth_monthly_extract": DISEASE_AUTH_MONTHLY_EXTRACT,
        "drop_bot_events": DROP_BOT_EVENTS,
        "engagement_segment_shares": ENGAGEMENT_SEGMENT_SHARES,
        "engagement_segments": ENGAGEMENT_SEGMENTS,
        "event_ingest": EVENT_INGEST,
        "event_validation_report": EVENT_VALIDATION_REPORT,
        "exact_url_match_rate": EXACT_URL_MATCH_RATE,
        "explode_diseases": EXPLODE_DISEASES,
        "favorite_category": FAVORITE_CATEGORY,
        "firm_audience_overlap": FIRM_AUDIENCE_OVERLAP,
        "firm_audience_personas": FIRM_AUDIENCE_PERSONAS,
        "firm_sessions_daily": FIRM_SESSIONS_DAILY,
        "firm_sessions_quarterly": FIRM_SESSIONS_QUARTERLY,
        "flag_activity": FLAG_ACTIVITY,
        "flag_excluded_visitors": FLAG_EXCLUDED_VISITORS,
        "frequency_by_month": FREQUENCY_BY_MONTH,
        "frequency_by_quarter": FREQUENCY_BY_QUARTER,
        "histogram": HISTOGRAM,
        "leave_one_out_peers": LEAVE_ONE_OUT_PEERS,
        "linked_visitors": LINKED_VISITORS,
        "lookup_rows": LOOKUP_ROWS,
        "mix_by_specialty_group": MIX_BY_SPECIALTY_GROUP,
        "monthly_auth_share_extract": MONTHLY_AUTH_SHARE_EXTRACT,
        "normalize_urls": NORMALIZE_URLS,
        "overall_auth_share": OVERALL_AUTH_SHARE,
        "peer_benchmark_monthly_report": PEER_BENCHMARK_MONTHLY_REPORT,
        "peer_benchmark_report": PEER_BENCHMARK_REPORT,
        "persona_bounds": PERSONA_BOUNDS,
        "persona_extract": PERSONA_EXTRACT,
        "persona_shift": PERSONA_SHIFT,
        "pharma_daily_activity": PHARMA_DAILY_ACTIVITY,
        "pharma_traffic_sources": PHARMA_TRAFFIC_SOURCES,
        "platform_breakdown": PLATFORM_BREAKDOWN,
        "reach_by_firm_extract": REACH_BY_FIRM_EXTRACT,
        "reach_by_site_extract": REACH_BY_SITE_EXTRACT,
        "rotate_mix": ROTATE_MIX,
        "select_cohort": SELECT_COHORT,
        "session_extract": SESSION_EXTRACT,
        "session_use_case_report": SESSION_USE_CASE_REPORT,
        "sessions_by_time_slot": SESSIONS_BY_TIME_SLOT,
        "sessions_per_visitor_by_specialty": SESSIONS_PER_VISITOR_BY_SPECIALTY,
        "site_auth_share": SITE_AUTH_SHARE,
        "site_auth_share_by_root": SITE_AUTH_SHARE_BY_ROOT,
        "site_lookup": SITE_LOOKUP,
        "specialty_frequency": SPECIALTY_FREQUENCY,
        "specialty_share": SPECIALTY_SHARE,
        "specialty_universe_load": SPECIALTY_UNIVERSE_LOAD,
        "stream_categorize_events": STREAM_CATEGORIZE_EVENTS,
        "stream_firm_sessions_daily": STREAM_FIRM_SESSIONS_DAILY,
        "stream_pharma_daily_activity": STREAM_PHARMA_DAILY_ACTIVITY,
        "stream_session_rollup": STREAM_SESSION_ROLLUP,
        "tag_use_cases": TAG_USE_CASES,
        "target_list_engagement": TARGET_LIST_ENGAGEMENT,
        "target_lookalikes": TARGET_LOOKALIKES,
        "taxonomy_change_impact": TAXONOMY_CHANGE_IMPACT,
        "taxonomy_gap_report": TAXONOMY_GAP_REPORT,
        "top_hosts": TOP_HOSTS,
        "universe_coverage": UNIVERSE_COVERAGE,
        "urls_per_session": URLS_PER_SESSION,
        "use_case_mix": USE_CASE_MIX,
        "use_case_vectors": USE_CASE_VECTORS,
        "value_counts": VALUE_COUNTS,
        "visit_frequency": VISIT_FREQUENCY,
        "visitor_erasure": VISITOR_ERASURE,
        "visitor_interest_extract": VISITOR_INTEREST_EXTRACT,
        "visitor_summary_by_list": VISITOR_SUMMARY_BY_LIST,
        "visitor_summary_extract": VISITOR_SUMMARY_EXTRACT,
        "visitor_upsert": VISITOR_UPSERT,
        "volume_ranking": VOLUME_RANKING,
    }
