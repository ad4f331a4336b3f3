"""Reference SQL for DuckDB that states what each query returns.

These statements run over the input tables registered as views under their
own names (``repo_crawl``, ``report_filters``).  They are written
independently of the Spark code, as plain SQL over the same rules, and the
test suite compares every query with its statement.  Each statement starts
from the raw listing: ``PROCESSED_CTE`` cleans it and derives the features.
"""

from __future__ import annotations

# Reference time of ages and recency (UTC).
AS_OF = "2026-03-15 00:00:00"

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"))
# Unicode White_Space: ASCII controls 9-13, space, U+0085 and the separator categories.
_WS = r"[\t\n\x0B\f\r\x{85}\pZ]"
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_ISO = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
        r"(Z|[+-][0-9]{2}:[0-9]{2})?)?")
_SOURCE = ["domain", "repo_name", "full_name", "description", "language", "stars", "forks", "watchers",
           "open_issues", "has_wiki", "has_pages", "has_projects", "size_kb", "created_at", "updated_at",
           "pushed_at", "default_branch", "owner_login", "owner_type", "license", "topics"]


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _count(c: str) -> str:
    s = _strip(c)
    return (f"coalesce(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) "
            f"WHEN regexp_full_match({s}, '{_NUM}') THEN TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS BIGINT) END, 0)")


def _instant(c: str) -> str:
    zoned = (f"CASE WHEN regexp_matches({c}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {c} "
             f"WHEN length({c}) = 10 THEN {c} || ' 00:00:00+00:00' ELSE {c} || '+00:00' END")
    return (f"CASE WHEN regexp_full_match({c}, '{_ISO}') THEN "
            f"timezone('UTC', TRY_CAST({zoned} AS TIMESTAMPTZ)) END")


def _days(c: str) -> str:
    return f"CAST(floor((epoch_us(TIMESTAMP '{AS_OF}') - epoch_us({c})) / 86400000000.0) AS BIGINT)"


def rnd(x: str, d: int) -> str:
    """NumPy-style rounding of a DOUBLE: scale, round half to even, unscale."""
    return f"(round_even(({x}) * {float(10 ** d)!r}, 0) / {float(10 ** d)!r} + 0.0)"


def ratio(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / CAST(CASE WHEN {den} = 0 THEN 1 ELSE {den} END AS DOUBLE))"


def round_ratio(num: str, den: str, d: int) -> str:
    """Exact num / den (integers) rounded half to even at d decimals, as a DOUBLE."""
    n = f"(CAST({num} AS HUGEINT) * {10 ** d})"
    dd = f"CAST({den} AS HUGEINT)"
    r = f"((({n} % {dd}) + {dd}) % {dd})"
    q = f"(({n} - {r}) // {dd})"
    up = f"(CASE WHEN 2 * {r} > {dd} OR (2 * {r} = {dd} AND {q} % 2 <> 0) THEN 1 ELSE 0 END)"
    return f"(CASE WHEN {dd} > 0 THEN CAST({q} + {up} AS DOUBLE) / {float(10 ** d)!r} + 0.0 END)"


def mean_r(c: str, s: int, d: int, times: int = 1) -> str:
    """Exact mean of a column holding values with s decimals, rounded at d decimals."""
    scaled = f"CAST(round({c} * {10 ** s}) AS HUGEINT)"
    return round_ratio(f"sum({scaled}) * {times}", f"count({c}) * {10 ** s}", d)


def share_r(flag: str, d: int, times: int = 1) -> str:
    return round_ratio(f"count_if({flag}) * {times}", "count(*)", d)


def _p99(col: str) -> str:
    """Exact percentile 0.99 with linear interpolation between order statistics."""
    return f"""(SELECT CASE WHEN ceil(pos) = floor(pos) THEN lo ELSE (ceil(pos) - pos) * lo + (pos - floor(pos)) * hi END
       FROM (SELECT 0.99::DOUBLE * (count(*) - 1) AS pos,
                    max(CASE WHEN rn = CAST(floor(0.99::DOUBLE * (cnt - 1)) AS BIGINT) THEN v END) AS lo,
                    max(CASE WHEN rn = CAST(ceil(0.99::DOUBLE * (cnt - 1)) AS BIGINT) THEN v END) AS hi
             FROM (SELECT CAST({col} AS DOUBLE) AS v, row_number() OVER (ORDER BY {col}) - 1 AS rn,
                          count(*) OVER () AS cnt FROM cleaned_topics)))"""


_norm_cols = ",\n    ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in _SOURCE)

_PROCESSED_TEMPLATE = f"""
norm AS (
  SELECT src_row,
    {_norm_cols},
    extracted_at, source_file
  FROM __SOURCE__
),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY full_name ORDER BY src_row) AS rn FROM norm) WHERE rn = 1
),
cleaned AS (
  SELECT src_row, {_strip('domain')} AS domain, repo_name, full_name, description,
         {_strip("coalesce(language, 'Unknown')")} AS language,
         {_count('stars')} AS stars, {_count('forks')} AS forks, {_count('watchers')} AS watchers,
         {_count('open_issues')} AS open_issues,
         coalesce(lower(has_wiki) IN ('true', '1'), false) AS has_wiki,
         coalesce(lower(has_pages) IN ('true', '1'), false) AS has_pages,
         coalesce(lower(has_projects) IN ('true', '1'), false) AS has_projects,
         {_count('size_kb')} AS size_kb, created_at, updated_at, pushed_at, default_branch, owner_login,
         {_strip('owner_type')} AS owner_type, {_strip("coalesce(license, 'No License')")} AS license,
         coalesce(topics, '') AS topics, extracted_at, source_file
  FROM firsts
  WHERE repo_name IS NOT NULL AND domain IS NOT NULL AND stars IS NOT NULL AND full_name IS NOT NULL
    AND {_count('stars')} >= 0 AND {_count('forks')} >= 0
),
cleaned_topics AS (
  SELECT *, list_filter(list_transform(string_split(topics, ','), lambda x: {_strip('x')}), lambda x: x <> '') AS topics_list
  FROM cleaned
),
dated AS (
  SELECT * REPLACE ({_instant('created_at')} AS created_at, {_instant('updated_at')} AS updated_at,
                    {_instant('pushed_at')} AS pushed_at)
  FROM cleaned_topics
),
aged AS (
  SELECT *, CAST(year(created_at) AS INTEGER) AS created_year, CAST(month(created_at) AS INTEGER) AS created_month,
         'Q' || CAST(quarter(created_at) AS VARCHAR) AS created_quarter,
         {_days('created_at')} AS age_days, {_days('updated_at')} AS days_since_update,
         {_days('pushed_at')} AS days_since_push,
         CAST(len(topics_list) AS INTEGER) AS topics_count
  FROM dated
),
caps AS (
  SELECT {_p99('stars')} AS ps, {_p99('forks')} AS pf,
         (SELECT CASE WHEN max(len(topics_list)) = 0 THEN 1 ELSE max(len(topics_list)) END FROM cleaned_topics) AS mt
),
processed AS (
  SELECT src_row, domain, repo_name, full_name, description, language, stars, forks, watchers, open_issues,
         has_wiki, has_pages, has_projects, size_kb, created_at, updated_at, pushed_at, default_branch,
         owner_login, owner_type, license, topics, extracted_at, source_file, created_year, created_month,
         created_quarter, age_days, {rnd('age_days / 365.25', 1)} AS age_years, days_since_update, days_since_push,
         {rnd(ratio('forks', 'stars'), 4)} AS fork_ratio, {rnd(ratio('open_issues', 'stars'), 6)} AS issues_per_star,
         {rnd(ratio('stars', 'age_days'), 2)} AS stars_per_day, {rnd(ratio('forks', 'age_days'), 4)} AS forks_per_day,
         coalesce(days_since_push <= 90, false) AS is_active,
         coalesce(days_since_update <= 30, false) AS is_recently_updated,
         coalesce(days_since_push > 365, false) AS is_stale,
         CASE WHEN stars <= 0 THEN NULL WHEN stars <= 5000 THEN 'Rising (<5K)' WHEN stars <= 20000 THEN 'Popular (5K-20K)'
              WHEN stars <= 50000 THEN 'Trending (20K-50K)' WHEN stars <= 100000 THEN 'Hot (50K-100K)'
              ELSE 'Legendary (100K+)' END AS star_tier,
         CASE WHEN size_kb <= -1 THEN NULL WHEN size_kb <= 1000 THEN 'Tiny (<1MB)' WHEN size_kb <= 10000 THEN 'Small (1-10MB)'
              WHEN size_kb <= 100000 THEN 'Medium (10-100MB)' ELSE 'Large (100MB+)' END AS size_tier,
         topics_list, topics_count, topics_count > 0 AS has_topics,
         coalesce(owner_type = 'Organization', false) AS is_org, license <> 'No License' AS has_license,
         license <> 'No License' AND has_wiki AS is_open_source_friendly,
         CASE WHEN ps <> 0 AND pf <> 0 THEN {rnd(
             "(6e-1 * (least(CAST(stars AS DOUBLE), ps) / ps) + 25e-2 * (least(CAST(forks AS DOUBLE), pf) / pf)"
             " + 15e-2 * (CAST(topics_count AS DOUBLE) / CAST(mt AS DOUBLE))) * 100.0", 1)} END AS popularity_score
  FROM aged, caps
)"""


PROCESSED_CTE = _PROCESSED_TEMPLATE.replace("__SOURCE__", "repo_crawl")


def with_processed(select: str, more_ctes: str = "") -> str:
    """A statement that first builds the processed table (plus ``more_ctes``), then runs ``select``."""
    extra = f",\n{more_ctes.strip().rstrip(',')}" if more_ctes.strip() else ""
    return f"WITH {PROCESSED_CTE}{extra}\n{select}"


def _ts(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S.%f')"


CLEAN_LISTING = with_processed("SELECT * EXCLUDE (topics_list) FROM cleaned_topics")

DEDUP_KEEP_FIRST = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY full_name ORDER BY src_row) AS rn FROM repo_crawl) WHERE rn = 1"""

_CLASSIFIED = f"""
marks AS (
  SELECT n.src_row, r.full_name AS raw_full_name, r.source_file,
         CASE WHEN n.src_row <> min(n.src_row) OVER (PARTITION BY n.full_name) THEN 'duplicate'
              WHEN n.repo_name IS NULL OR n.domain IS NULL OR n.stars IS NULL OR n.full_name IS NULL THEN 'missing_required'
              WHEN {_count('n.stars')} < 0 OR {_count('n.forks')} < 0 THEN 'negative_count' END AS reason
  FROM norm n JOIN repo_crawl r USING (src_row)
)"""

REJECTED_ROWS = with_processed(
    "SELECT src_row, raw_full_name AS full_name, reason FROM marks WHERE reason IS NOT NULL", _CLASSIFIED)

CLEANING_AUDIT = with_processed("""
SELECT count(*) AS rows_read, count_if(reason = 'duplicate') AS duplicates_removed,
       count_if(reason = 'missing_required') AS missing_removed, count_if(reason = 'negative_count') AS negative_removed,
       count_if(reason IS NULL) AS rows_kept, count(*) - count_if(reason IS NULL) AS rows_removed
FROM marks""", _CLASSIFIED)

AUDIT_BY_SOURCE_FILE = with_processed("""
SELECT m.source_file, count(*) AS rows_read, count_if(reason IS NULL) AS rows_kept,
       count_if(reason = 'duplicate') AS rows_duplicate,
       count_if(reason IS NOT NULL AND reason <> 'duplicate') AS rows_invalid,
       max(r.extracted_at) AS latest_extracted_at
FROM marks m JOIN repo_crawl r USING (src_row) GROUP BY m.source_file""", _CLASSIFIED)

REPO_DATES_AND_AGE = with_processed("""
SELECT full_name, created_at, updated_at, pushed_at, created_year, created_month, created_quarter,
       age_days, age_years, days_since_update, days_since_push FROM processed""")

ENGAGEMENT_RATES = with_processed(
    "SELECT full_name, fork_ratio, issues_per_star, stars_per_day, forks_per_day FROM processed")
ACTIVITY_FLAGS = with_processed("SELECT full_name, is_active, is_recently_updated, is_stale FROM processed")
STAR_AND_SIZE_TIERS = with_processed("SELECT full_name, star_tier, size_tier FROM processed")
TOPIC_LISTS = with_processed("SELECT full_name, topics_list, topics_count, has_topics FROM processed")
OWNERSHIP_FLAGS = with_processed("SELECT full_name, is_org, has_license, is_open_source_friendly FROM processed")
POPULARITY_SCORE = with_processed("SELECT full_name, popularity_score FROM processed")
STARS_VS_FORKS = with_processed("SELECT full_name, stars, forks FROM processed")
TRANSFORM_STAGE = with_processed("SELECT * FROM processed")
STG_REPOS = with_processed(
    "SELECT * EXCLUDE (src_row, description, topics, topics_list, extracted_at, source_file) FROM processed")

INT_LANGUAGE_STATS = with_processed(f"""
SELECT language, count(full_name) AS nb_repos, sum(stars) AS total_stars, sum(forks) AS total_forks,
       {mean_r('stars', 0, 2)} AS avg_stars, {rnd('quantile_cont(CAST(stars AS DOUBLE), 0.5)', 2)} AS median_stars,
       {mean_r('fork_ratio', 4, 2)} AS avg_fork_ratio, {mean_r('age_years', 1, 2)} AS avg_age_years,
       {share_r('is_active', 2)} AS pct_active, {mean_r('topics_count', 0, 2)} AS avg_topics,
       {mean_r('popularity_score', 1, 2)} AS avg_score
FROM processed GROUP BY language""")

INT_DOMAIN_LANGUAGE = with_processed(f"""
SELECT domain, language, count(full_name) AS nb_repos, {mean_r('stars', 0, 1)} AS avg_stars
FROM processed GROUP BY domain, language""")

MART_KPIS = with_processed(f"""
SELECT count(*) AS total_repos, coalesce(sum(stars), 0) AS total_stars, coalesce(sum(forks), 0) AS total_forks,
       {mean_r('stars', 0, 0)} AS avg_stars, {rnd('quantile_cont(CAST(stars AS DOUBLE), 0.5)', 0)} AS median_stars,
       max(stars) AS max_stars, {mean_r('age_years', 1, 1)} AS avg_age_years,
       {share_r('is_active', 1, 100)} AS pct_active_repos, {share_r('is_org', 1, 100)} AS pct_org_repos,
       {share_r('has_license', 1, 100)} AS pct_with_license, {mean_r('fork_ratio', 4, 4)} AS avg_fork_ratio,
       coalesce(sum(open_issues), 0) AS total_open_issues, count(DISTINCT language) AS unique_languages,
       count(DISTINCT domain) AS unique_domains, {mean_r('popularity_score', 1, 1)} AS avg_popularity_score
FROM processed""")

MART_DOMAIN = with_processed(f"""
SELECT *, {round_ratio('total_stars * 100', 'sum(total_stars) OVER ()', 2)} AS stars_share_pct FROM (
  SELECT domain, count(full_name) AS nb_repos, sum(stars) AS total_stars, sum(forks) AS total_forks,
         {mean_r('stars', 0, 2)} AS avg_stars, max(stars) AS max_stars, {mean_r('age_years', 1, 2)} AS avg_age_years,
         {share_r('is_active', 2)} AS pct_active, {mean_r('popularity_score', 1, 2)} AS avg_score,
         {mean_r('topics_count', 0, 2)} AS avg_topics, {share_r('is_org', 2)} AS pct_org
  FROM processed GROUP BY domain)""")

MART_LANGUAGE = with_processed(f"""
SELECT language, count(full_name) AS nb_repos, sum(stars) AS total_stars, {mean_r('stars', 0, 2)} AS avg_stars,
       {rnd('quantile_cont(CAST(stars AS DOUBLE), 0.5)', 2)} AS median_stars, {mean_r('forks', 0, 2)} AS avg_forks,
       {mean_r('fork_ratio', 4, 2)} AS avg_fork_ratio, {share_r('is_active', 2)} AS pct_active,
       {mean_r('popularity_score', 1, 2)} AS avg_score
FROM processed GROUP BY language""")

MART_OWNER_TYPE = with_processed(f"""
SELECT owner_type, count(full_name) AS nb_repos, sum(stars) AS total_stars, {mean_r('stars', 0, 2)} AS avg_stars,
       {mean_r('popularity_score', 1, 2)} AS avg_score, {share_r('is_active', 2)} AS pct_active,
       {share_r('has_license', 2)} AS pct_licensed
FROM processed WHERE owner_type IS NOT NULL GROUP BY owner_type""")

MART_LICENSE = with_processed(f"""
SELECT *, {round_ratio('nb_repos * 100', 'sum(nb_repos) OVER ()', 2)} AS repos_share_pct FROM (
  SELECT license, count(full_name) AS nb_repos, sum(stars) AS total_stars, {mean_r('stars', 0, 2)} AS avg_stars,
         {mean_r('popularity_score', 1, 2)} AS avg_score
  FROM processed GROUP BY license ORDER BY nb_repos DESC, license LIMIT 20)""")

MART_STAR_TIER = with_processed(f"""
SELECT star_tier, count(full_name) AS nb_repos, sum(stars) AS total_stars, {mean_r('stars', 0, 2)} AS avg_stars,
       {mean_r('forks', 0, 2)} AS avg_forks, {mean_r('fork_ratio', 4, 2)} AS avg_fork_ratio,
       {mean_r('popularity_score', 1, 2)} AS avg_score, {share_r('is_active', 2)} AS pct_active,
       {share_r('is_org', 2)} AS pct_org
FROM processed WHERE star_tier IS NOT NULL GROUP BY star_tier""")

MART_CREATION_TREND = with_processed(f"""
SELECT created_year, created_quarter, count(full_name) AS nb_repos, {mean_r('stars', 0, 2)} AS avg_stars,
       {mean_r('forks', 0, 2)} AS avg_forks, {mean_r('popularity_score', 1, 2)} AS avg_score,
       {share_r('is_org', 2)} AS pct_org, {share_r('has_license', 2)} AS pct_licensed,
       CAST(created_year AS VARCHAR) || ' ' || created_quarter AS label
FROM processed WHERE created_at IS NOT NULL GROUP BY created_year, created_quarter""")

MART_ACTIVITY_BY_DOMAIN = with_processed(f"""
SELECT domain, nb_active, nb_stale, nb_total, avg_days_push,
       {round_ratio('nb_active * 100', 'nb_total', 1)} AS pct_active,
       {round_ratio('nb_stale * 100', 'nb_total', 1)} AS pct_stale
FROM (SELECT domain, count_if(is_active) AS nb_active, count_if(is_stale) AS nb_stale, count(*) AS nb_total,
             {mean_r('days_since_push', 0, 1)} AS avg_days_push
      FROM processed GROUP BY domain)""")

MART_TOP_REPOS = with_processed("""
SELECT CAST(row_number() OVER (ORDER BY stars DESC, src_row) AS INTEGER) AS rank, full_name, repo_name, domain, language,
       stars, forks, open_issues, license, owner_type, age_years, days_since_push, fork_ratio, stars_per_day,
       topics_count, is_active, popularity_score, star_tier
FROM processed ORDER BY stars DESC, src_row LIMIT 200""")

MART_ENGAGEMENT = with_processed(f"""
SELECT domain, {mean_r('fork_ratio', 4, 4)} AS avg_fork_ratio, {mean_r('issues_per_star', 6, 4)} AS avg_issues_per_star,
       {mean_r('stars_per_day', 2, 4)} AS avg_stars_per_day, {mean_r('topics_count', 0, 4)} AS avg_topics_count,
       {share_r('has_wiki', 4)} AS pct_has_wiki, {share_r('has_pages', 4)} AS pct_has_pages,
       {share_r('has_projects', 4)} AS pct_has_projects
FROM processed GROUP BY domain""")

_OCCURRENCES = """
occ AS (SELECT src_row, t.pos, t.topic FROM processed,
        LATERAL (SELECT unnest(topics_list) AS topic, generate_subscripts(topics_list, 1) AS pos) t),
freq AS (SELECT topic, count(*) AS frequency, min(src_row * 100000 + pos) AS first_seen FROM occ GROUP BY topic)"""

MART_TOPICS_FREQUENCY = with_processed("""
SELECT topic, frequency, CAST(row_number() OVER (ORDER BY frequency DESC, first_seen) AS INTEGER) AS rank
FROM freq ORDER BY frequency DESC, first_seen LIMIT 100""", _OCCURRENCES)

TOP_TOPICS = with_processed("""
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, first_seen) AS INTEGER) AS rank, topic, frequency AS count
FROM freq ORDER BY frequency DESC, first_seen LIMIT 20""", _OCCURRENCES)

MART_DEFAULT_BRANCH = with_processed(f"""
SELECT default_branch, count(full_name) AS nb_repos, {mean_r('stars', 0, 1)} AS avg_stars
FROM processed WHERE default_branch IS NOT NULL GROUP BY default_branch ORDER BY nb_repos DESC, default_branch LIMIT 10""")

DOMAIN_LANGUAGE_STARS_LONG = with_processed("""
SELECT d.domain, l.language, coalesce(s.total_stars, 0) AS total_stars
FROM (SELECT DISTINCT domain FROM processed) d, (SELECT DISTINCT language FROM processed) l
LEFT JOIN (SELECT domain, language, sum(stars) AS total_stars FROM processed GROUP BY domain, language) s
  ON s.domain = d.domain AND s.language = l.language""")

STARS_BY_DOMAIN = with_processed("""
SELECT domain, sum(stars) AS total_stars, sum(stars) / 1e6 AS stars_millions FROM processed GROUP BY domain""")

YEARLY_TREND = with_processed("""
SELECT created_year, count(*) AS nb_repos, avg(stars) AS avg_stars FROM processed
WHERE created_year >= 2010 GROUP BY created_year""")

BASE_MEASURES_BY_DOMAIN = with_processed("""
SELECT domain, count(*) AS total_repos, sum(stars) AS total_stars, avg(stars) AS avg_stars,
       quantile_cont(CAST(stars AS DOUBLE), 0.5) AS median_stars,
       CAST(sum(CAST(round(fork_ratio * 10000) AS HUGEINT)) AS DOUBLE) / (count(fork_ratio) * 10000e0) AS avg_fork_ratio,
       CAST(sum(CAST(round(popularity_score * 10) AS HUGEINT)) AS DOUBLE) / (count(popularity_score) * 10e0) AS avg_popularity_score
FROM processed GROUP BY domain""")

ACTIVITY_MEASURES_BY_DOMAIN = with_processed("""
SELECT domain, count_if(is_active) * 100e0 / count(*) AS pct_active, count_if(is_stale) * 100e0 / count(*) AS pct_stale,
       count_if(is_recently_updated) * 100e0 / count(*) AS pct_recently_updated
FROM processed GROUP BY domain""")

OWNERSHIP_MEASURES_BY_DOMAIN = with_processed("""
SELECT domain, count_if(coalesce(lower(owner_type) = 'organization', false)) * 100e0 / count(*) AS pct_org,
       count_if(has_license) * 100e0 / count(*) AS pct_with_license
FROM processed GROUP BY domain""")

STAR_DECOMPOSITION = with_processed("""
SELECT 0 AS level, NULL AS domain, NULL AS language, NULL AS full_name, sum(stars) AS total_stars FROM processed
UNION ALL SELECT 1, domain, NULL, NULL, sum(stars) FROM processed GROUP BY domain
UNION ALL SELECT 2, domain, language, NULL, sum(stars) FROM processed GROUP BY domain, language
UNION ALL SELECT 3, domain, language, full_name, stars FROM processed""")

DOMAIN_RANK = with_processed("""
SELECT domain, total_stars, CAST(rank() OVER (ORDER BY total_stars DESC) AS INTEGER) AS rank
FROM (SELECT domain, sum(stars) AS total_stars FROM processed GROUP BY domain)""")

TOP_N_DENSE = with_processed("""
SELECT full_name, stars, dense_rank FROM (
  SELECT full_name, stars, CAST(dense_rank() OVER (ORDER BY stars DESC) AS INTEGER) AS dense_rank FROM processed)
WHERE dense_rank <= 10""")

YOY_GROWTH = with_processed("""
SELECT c.created_year, c.nb_repos, coalesce(p.nb_repos, 0) AS prev_nb_repos,
       CASE WHEN coalesce(p.nb_repos, 0) <> 0 THEN CAST(c.nb_repos - p.nb_repos AS DOUBLE) / p.nb_repos * 100e0 END AS yoy_pct
FROM (SELECT created_year, count(*) AS nb_repos FROM processed WHERE created_year IS NOT NULL GROUP BY created_year) c
LEFT JOIN (SELECT created_year, count(*) AS nb_repos FROM processed WHERE created_year IS NOT NULL GROUP BY created_year) p
  ON p.created_year = c.created_year - 1""")

CUMULATIVE_REPOS = with_processed("""
SELECT created_year, created_quarter, nb_repos,
       sum(nb_repos) OVER (ORDER BY created_year, created_quarter ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_repos
FROM (SELECT created_year, created_quarter, count(*) AS nb_repos FROM processed WHERE created_at IS NOT NULL
      GROUP BY created_year, created_quarter)""")

TIER_COUNTS = with_processed("""
SELECT t.tier_order, t.star_tier, coalesce(c.n, 0) AS nb_repos
FROM (VALUES (1, 'Rising (<5K)'), (2, 'Popular (5K-20K)'), (3, 'Trending (20K-50K)'), (4, 'Hot (50K-100K)'),
             (5, 'Legendary (100K+)')) t(tier_order, star_tier)
LEFT JOIN (SELECT star_tier, count(*) AS n FROM processed GROUP BY star_tier) c USING (star_tier)""")

ACTIVITY_RATES = with_processed("""
SELECT domain, count_if(is_active) * 100e0 / count(*) AS pct_active, count_if(is_stale) * 100e0 / count(*) AS pct_stale
FROM processed GROUP BY domain""")

HEADLINE_RATES = with_processed("""
SELECT count_if(is_active) * 100e0 / count(*) AS pct_active, count_if(is_stale) * 100e0 / count(*) AS pct_stale,
       count_if(is_org) * 100e0 / count(*) AS pct_org, avg(stars) AS avg_stars,
       CAST(sum(CAST(round(fork_ratio * 10000) AS HUGEINT)) AS DOUBLE) / (count(fork_ratio) * 10000e0) AS avg_fork_ratio,
       CAST(sum(CAST(round(age_years * 10) AS HUGEINT)) AS DOUBLE) / (count(age_years) * 10e0) AS avg_age_years
FROM processed""")

OWNER_SPLIT = with_processed("""
SELECT owner_type, count(*) AS nb_repos, count(*) * 100e0 / sum(count(*)) OVER () AS pct_repos, avg(stars) AS avg_stars
FROM processed WHERE owner_type IS NOT NULL GROUP BY owner_type""")

_INFLUENCE = """
totals AS (SELECT count(*) AS n, sum(stars) AS s FROM processed),
long AS (
  UNPIVOT (SELECT stars, domain, language, owner_type, license, size_tier, default_branch, created_quarter,
                  CAST(has_wiki AS VARCHAR) AS has_wiki, CAST(has_pages AS VARCHAR) AS has_pages,
                  CAST(has_projects AS VARCHAR) AS has_projects, CAST(has_topics AS VARCHAR) AS has_topics,
                  CAST(is_org AS VARCHAR) AS is_org, CAST(is_active AS VARCHAR) AS is_active,
                  CAST(is_stale AS VARCHAR) AS is_stale FROM processed)
  ON domain, language, owner_type, license, size_tier, default_branch, created_quarter, has_wiki, has_pages,
     has_projects, has_topics, is_org, is_active, is_stale INTO NAME factor VALUE value),
per AS (SELECT factor, value, count(*) AS nb_repos, sum(stars) AS ssum FROM long GROUP BY factor, value),
scored AS (SELECT factor, value, nb_repos, ssum / nb_repos AS avg_stars,
                  CASE WHEN n - nb_repos > 0 THEN (s - ssum) / (n - nb_repos) END AS avg_stars_others
           FROM per, totals)"""

KEY_INFLUENCERS = with_processed("""
SELECT factor, value, nb_repos, avg_stars, avg_stars_others, avg_stars - avg_stars_others AS uplift,
       CAST(rank() OVER (PARTITION BY factor ORDER BY avg_stars - avg_stars_others DESC NULLS LAST) AS INTEGER) AS rank
FROM scored""", _INFLUENCE)

LEADERS = with_processed("""
SELECT (SELECT full_name FROM processed ORDER BY stars DESC, src_row LIMIT 1) AS top_repo,
       (SELECT stars FROM processed ORDER BY stars DESC, src_row LIMIT 1) AS top_repo_stars,
       (SELECT domain FROM processed GROUP BY domain ORDER BY sum(stars) DESC, domain LIMIT 1) AS top_domain,
       (SELECT language FROM processed WHERE language <> 'Unknown' GROUP BY language ORDER BY count(*) DESC, language LIMIT 1) AS top_language""")

QUALITY_REPORT = with_processed("""
SELECT rule, violations, violations = 0 AS passed FROM (
  UNPIVOT (SELECT count(*) - count(DISTINCT full_name) AS duplicate_full_name,
                  count_if(repo_name IS NULL OR domain IS NULL OR stars IS NULL OR full_name IS NULL) AS null_required,
                  count_if(language IS NULL OR license IS NULL) AS null_language_or_license,
                  count_if(has_wiki IS NULL OR has_pages IS NULL OR has_projects IS NULL OR is_active IS NULL) AS null_flags,
                  count_if(coalesce(stars < 0 OR forks < 0 OR open_issues < 0, false)) AS negative_counts,
                  count_if(age_days IS NULL OR age_days <= 0) AS age_not_positive,
                  count_if(coalesce(fork_ratio < 0, false)) AS negative_fork_ratio,
                  count_if(popularity_score IS NULL OR popularity_score < 0 OR popularity_score > 100) AS score_out_of_range,
                  count_if(star_tier IS NULL) AS null_star_tier,
                  count_if(NOT coalesce(created_quarter IN ('Q1', 'Q2', 'Q3', 'Q4'), false)) AS invalid_quarter,
                  count_if(stars_per_day IS NULL OR stars_per_day < 0) AS negative_stars_per_day
           FROM processed)
  ON COLUMNS(*) INTO NAME rule VALUE violations) u""")

REPOS_IN_TOP_DOMAINS = with_processed("""
SELECT full_name, domain, stars FROM processed WHERE domain IN (
  SELECT domain FROM (SELECT domain, rank() OVER (ORDER BY sum(stars) DESC) AS r FROM processed GROUP BY domain) WHERE r <= 3)""")

_VIEWS = """
views AS (
  SELECT filter_id, group_by,
         CASE WHEN len(list_filter(domains, lambda x: x IS NOT NULL)) > 0 THEN list_filter(domains, lambda x: x IS NOT NULL) END AS d,
         CASE WHEN len(list_filter(languages, lambda x: x IS NOT NULL)) > 0 THEN list_filter(languages, lambda x: x IS NOT NULL) END AS l,
         CASE WHEN len(list_filter(star_tiers, lambda x: x IS NOT NULL)) > 0 THEN list_filter(star_tiers, lambda x: x IS NOT NULL) END AS t,
         CASE WHEN len(list_filter(owner_types, lambda x: x IS NOT NULL)) > 0 THEN list_filter(owner_types, lambda x: x IS NOT NULL) END AS o,
         year_from, year_to, active, stale
  FROM report_filters),
selected AS (
  SELECT v.filter_id, v.group_by, p.* FROM processed p, views v
  WHERE (v.d IS NULL OR coalesce(list_contains(v.d, p.domain), false))
    AND (v.l IS NULL OR coalesce(list_contains(v.l, p.language), false))
    AND (v.t IS NULL OR coalesce(list_contains(v.t, p.star_tier), false))
    AND (v.o IS NULL OR coalesce(list_contains(v.o, p.owner_type), false))
    AND (v.year_from IS NULL OR coalesce(p.created_year >= v.year_from, false))
    AND (v.year_to IS NULL OR coalesce(p.created_year <= v.year_to, false))
    AND (v.active IS NULL OR p.is_active = v.active)
    AND (v.stale IS NULL OR p.is_stale = v.stale))"""

SLICE_DETAIL_ROWS = with_processed("SELECT filter_id, full_name FROM selected", _VIEWS)

SLICE_YOY_GROWTH = with_processed("""
SELECT c.filter_id, c.created_year, c.nb_repos, coalesce(p.nb_repos, 0) AS prev_nb_repos,
       CASE WHEN coalesce(p.nb_repos, 0) <> 0 THEN CAST(c.nb_repos - p.nb_repos AS DOUBLE) / p.nb_repos * 100e0 END AS yoy_pct
FROM (SELECT filter_id, created_year, count(*) AS nb_repos FROM selected WHERE created_year IS NOT NULL
      GROUP BY filter_id, created_year) c
LEFT JOIN (SELECT filter_id, created_year, count(*) AS nb_repos FROM selected WHERE created_year IS NOT NULL
           GROUP BY filter_id, created_year) p
  ON p.filter_id = c.filter_id AND p.created_year = c.created_year - 1""", _VIEWS)

SLICE_MEASURES = with_processed("""
SELECT filter_id, group_value, count(full_name) AS total_repos, sum(stars) AS total_stars, avg(stars) AS avg_stars,
       quantile_cont(CAST(stars AS DOUBLE), 0.5) AS median_stars,
       CAST(sum(CAST(round(fork_ratio * 10000) AS HUGEINT)) AS DOUBLE) / (nullif(count(fork_ratio), 0) * 10000e0) AS avg_fork_ratio,
       CAST(sum(CAST(round(popularity_score * 10) AS HUGEINT)) AS DOUBLE) / (nullif(count(popularity_score), 0) * 10e0) AS avg_popularity_score,
       count_if(is_active) * 100e0 / nullif(count(full_name), 0) AS pct_active,
       count_if(is_stale) * 100e0 / nullif(count(full_name), 0) AS pct_stale,
       count_if(is_recently_updated) * 100e0 / nullif(count(full_name), 0) AS pct_recently_updated,
       count_if(coalesce(lower(owner_type) = 'organization', false)) * 100e0 / nullif(count(full_name), 0) AS pct_org,
       count_if(has_license) * 100e0 / nullif(count(full_name), 0) AS pct_with_license
FROM (
  SELECT filter_id, CASE group_by WHEN 'domain' THEN domain WHEN 'language' THEN language
                                  WHEN 'owner_type' THEN owner_type WHEN 'star_tier' THEN star_tier
                                  WHEN 'created_year' THEN CAST(created_year AS VARCHAR) END AS group_value,
         full_name, stars, fork_ratio, popularity_score, is_active, is_stale, is_recently_updated, owner_type, has_license
  FROM selected
  UNION ALL
  SELECT filter_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM views v WHERE group_by IS NULL AND NOT EXISTS (SELECT 1 FROM selected s WHERE s.filter_id = v.filter_id))
GROUP BY filter_id, group_value""", _VIEWS)

OVERVIEW = with_processed("""
SELECT count(*) AS nb_rows, list_sort(list(DISTINCT domain)) AS domains, count(DISTINCT language) AS nb_languages,
       min(stars) AS min_stars, max(stars) AS max_stars, min(created_year) AS min_created_year,
       max(created_year) AS max_created_year
FROM processed""")

_PROCESSED_COLUMNS = [
    "src_row", "domain", "repo_name", "full_name", "description", "language", "stars", "forks", "watchers",
    "open_issues", "has_wiki", "has_pages", "has_projects", "size_kb", "created_at", "updated_at", "pushed_at",
    "default_branch", "owner_login", "owner_type", "license", "topics", "extracted_at", "source_file",
    "created_year", "created_month", "created_quarter", "age_days", "age_years", "days_since_update",
    "days_since_push", "fork_ratio", "issues_per_star", "stars_per_day", "forks_per_day", "is_active",
    "is_recently_updated", "is_stale", "star_tier", "size_tier", "topics_list", "topics_count", "has_topics",
    "is_org", "has_license", "is_open_source_friendly", "popularity_score",
]

NULL_PROFILE = with_processed(
    "SELECT column_name, null_count FROM (UNPIVOT (SELECT "
    + ", ".join(f"count(*) - count({c}) AS {c}" for c in _PROCESSED_COLUMNS)
    + " FROM processed) ON COLUMNS(*) INTO NAME column_name VALUE null_count) u WHERE null_count > 0")


def _histogram(value: str, bins: int = 50) -> str:
    return with_processed(f"""
SELECT b.bin, s.lo + (b.bin - 1) * s.w AS bin_start, s.lo + b.bin * s.w AS bin_end, coalesce(c.n, 0) AS nb_repos
FROM (SELECT CAST(i AS INTEGER) AS bin FROM range(1, {bins + 1}) t(i)) b
CROSS JOIN stats s
LEFT JOIN (SELECT least(CAST(floor((v - lo) / w) AS INTEGER) + 1, {bins}) AS bin, count(*) AS n
           FROM vals, stats GROUP BY 1) c ON c.bin = b.bin""", f"""
vals AS (SELECT {value} AS v FROM processed),
stats0 AS (SELECT min(v) AS lo0, max(v) AS hi0, count(v) AS n FROM vals),
stats AS (SELECT lo, hi, (hi - lo) / {float(bins)!r} AS w FROM (
            SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
                   CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM stats0 WHERE n > 0))""")


STARS_HISTOGRAM = _histogram("CAST(stars AS DOUBLE)")
LOG_STARS_HISTOGRAM = _histogram("ln(1 + CAST(stars AS DOUBLE))")

TOP_LANGUAGES = with_processed("""
SELECT language, count(*) AS nb_repos FROM processed WHERE language <> 'Unknown'
GROUP BY language ORDER BY nb_repos DESC, language LIMIT 15""")

TOP_LANGUAGES_WEB = with_processed("""
SELECT language, count(*) AS nb_repos FROM processed GROUP BY language ORDER BY nb_repos DESC, language LIMIT 10""")

TOP_LANGUAGE_HEATMAP = with_processed("""
SELECT d.domain, t.language, coalesce(s.total, 0) / 1000.0 AS stars_thousands
FROM (SELECT DISTINCT domain FROM processed WHERE language IN (SELECT language FROM top)) d
CROSS JOIN top t
LEFT JOIN (SELECT domain, language, sum(stars) AS total FROM processed GROUP BY domain, language) s
  ON s.domain = d.domain AND s.language = t.language""", """
top AS (SELECT language FROM processed WHERE language <> 'Unknown' GROUP BY language
        ORDER BY count(*) DESC, language LIMIT 8)""")

_ACTIVITY = f"""
activity AS (
  SELECT domain, {round_ratio('count_if(is_active) * 100', 'count(*)', 1)} AS pct_active,
         {round_ratio('count_if(is_stale) * 100', 'count(*)', 1)} AS pct_stale
  FROM processed GROUP BY domain)"""

ACTIVITY_BREAKDOWN = with_processed(f"""
SELECT domain, pct_active, pct_stale, {rnd('greatest(0e0, 100e0 - pct_active - pct_stale)', 1)} AS pct_between
FROM activity""", _ACTIVITY)

DOMAIN_LEADERBOARD = with_processed("""
SELECT t.domain, t.total_stars, t.avg_stars, a.pct_active, a.pct_stale
FROM (SELECT domain, sum(stars) AS total_stars, avg(stars) AS avg_stars FROM processed GROUP BY domain
      ORDER BY total_stars DESC, domain LIMIT 10) t
LEFT JOIN activity a USING (domain)""", _ACTIVITY)

REPO_LEADERBOARD = with_processed("""
SELECT rank, full_name, domain, language, stars, popularity_score,
       CAST(floor((stars * 200 + m) / (2 * m)) AS INTEGER) AS pct_of_max,
       CASE WHEN stars < 1000 THEN CAST(stars AS VARCHAR)
            ELSE CAST((stars + 50) // 100 // 10 AS VARCHAR) || '.' || CAST((stars + 50) // 100 % 10 AS VARCHAR) || 'K'
       END AS stars_label,
       CASE WHEN popularity_score >= 90 THEN 'high' WHEN popularity_score >= 70 THEN 'medium' ELSE 'low' END AS score_band,
       CASE WHEN is_active THEN 'active' ELSE 'inactive' END AS activity,
       CASE WHEN domain = 'Python' THEN 'python' WHEN contains(domain, 'Machine') OR contains(domain, 'Deep') THEN 'ml'
            WHEN domain IN ('Go', 'Rust') THEN 'go_rust' ELSE 'other' END AS domain_group
FROM (SELECT CAST(row_number() OVER (ORDER BY stars DESC, src_row) AS INTEGER) AS rank, *,
             max(stars) OVER () AS m FROM processed)
WHERE rank <= 15""")

FACT_WITH_DIMENSIONS = with_processed(f"""
SELECT p.full_name, p.domain, p.language, p.owner_type, p.license, p.star_tier, p.stars,
       d.v AS domain_stars_share_pct, l.v AS language_avg_stars, o.v AS owner_type_pct_active,
       c.v AS license_repos_share_pct, t.v AS star_tier_avg_stars, q.v AS trend_label
FROM processed p
LEFT JOIN (SELECT domain, {round_ratio('sum(stars) * 100', 'sum(sum(stars)) OVER ()', 2)} AS v
           FROM processed GROUP BY domain) d ON d.domain = p.domain
LEFT JOIN (SELECT language, {mean_r('stars', 0, 2)} AS v FROM processed GROUP BY language) l ON l.language = p.language
LEFT JOIN (SELECT owner_type, {share_r('is_active', 2)} AS v FROM processed WHERE owner_type IS NOT NULL
           GROUP BY owner_type) o ON o.owner_type = p.owner_type
LEFT JOIN (SELECT license, {round_ratio('n * 100', 'sum(n) OVER ()', 2)} AS v FROM (
             SELECT license, count(*) AS n FROM processed GROUP BY license ORDER BY n DESC, license LIMIT 20)) c
  ON c.license = p.license
LEFT JOIN (SELECT star_tier, {mean_r('stars', 0, 2)} AS v FROM processed WHERE star_tier IS NOT NULL
           GROUP BY star_tier) t ON t.star_tier = p.star_tier
LEFT JOIN (SELECT created_year, created_quarter, CAST(created_year AS VARCHAR) || ' ' || created_quarter AS v
           FROM processed WHERE created_at IS NOT NULL GROUP BY created_year, created_quarter) q
  ON q.created_year = p.created_year AND q.created_quarter = p.created_quarter""")

EXPORT_CSV_LAYERS = with_processed("""
SELECT full_name,
       coalesce(strftime(created_at, '%Y-%m-%d %H:%M:%S') || '+00:00', '') AS created_at,
       coalesce(strftime(updated_at, '%Y-%m-%d %H:%M:%S') || '+00:00', '') AS updated_at,
       coalesce(strftime(pushed_at, '%Y-%m-%d %H:%M:%S') || '+00:00', '') AS pushed_at,
       array_to_string(topics_list, ',') AS topics_list
FROM processed""")

STREAM_CLEAN_LISTING = CLEAN_LISTING
STREAM_AUDIT_COUNTS = CLEANING_AUDIT
STREAM_DOMAIN_REPO_COUNTS = with_processed(
    "SELECT domain, count(*) AS nb_repos, sum(stars) AS total_stars FROM cleaned GROUP BY domain")


# Delivered files parsed in SQL: records, then fields, matched to columns by header name.
_Q = '"(?:[^"]|"")*"'
_FIELD_BODY = f'(?:{_Q}|(?:[^,"\\r\\n][^,\\r\\n]*)?)'
_RECORD_RE = f"({_FIELD_BODY}(?:,{_FIELD_BODY})*)(?:\\r\\n|\\n|\\r|$)"
_FIELD_RE = f',({_Q}|(?:[^,"][^,]*)?)'
_HEADERS = ["Domain", "Repository Name", "Full Name", "Description", "Primary Language", "Stars Count",
            "Forks Count", "Watchers Count", "Open Issues Count", "Has Wiki", "Has Pages", "Has Projects",
            "Size (KB)", "Created At", "Updated At", "Pushed At", "Default Branch", "Owner Login", "Owner Type",
            "License", "Topics"]


def _unquote(x: str) -> str:
    return (f"CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
            f"THEN replace({x}[2:length({x}) - 1], '\"\"', '\"') ELSE {x} END")


_PARSED = f"""
records AS (
  SELECT file_name, delivered_at, body,
         list_filter(regexp_extract_all(regexp_replace(body, '^\uFEFF', ''), '{_RECORD_RE}', 1),
                     lambda r: regexp_replace(r, '{_WS}', '', 'g') <> '') AS recs
  FROM csv_drops),
files AS (
  SELECT file_name, delivered_at, body, recs,
         list_transform(regexp_extract_all(',' || recs[1], '{_FIELD_RE}', 1), lambda x: {_unquote('x')}) AS header
  FROM records WHERE len(recs) >= 1),
drop_rows AS (
  SELECT f.file_name, f.header, CAST(t.pos AS BIGINT) AS record_no,
         list_transform(regexp_extract_all(',' || t.rec, '{_FIELD_RE}', 1), lambda x: {_unquote('x')}) AS fields
  FROM files f, LATERAL (SELECT unnest(f.recs[2:]) AS rec, generate_subscripts(f.recs[2:], 1) AS pos) t),
raw_drops AS (
  SELECT (r.file_rank << 32) + d.record_no AS src_row,
         {", ".join(f"CASE WHEN list_position(d.header, '{h}') > 0 THEN d.fields[list_position(d.header, '{h}')] END AS {c}" for h, c in zip(_HEADERS, _SOURCE))},
         'run' AS extracted_at, d.file_name AS source_file
  FROM drop_rows d JOIN (SELECT file_name, row_number() OVER (ORDER BY file_name) AS file_rank FROM csv_drops) r
    USING (file_name))"""

_EXPECTED = "[" + ", ".join("'" + h + "'" for h in _HEADERS) + "]"

DROP_FILE_CHECKS = f"""WITH {_PARSED.strip()}
SELECT f.file_name, CAST(len(f.recs) - 1 AS BIGINT) AS n_records,
       len(list_filter({_EXPECTED}, lambda h: NOT list_contains(f.header, h))) = 0
         AND len(list_filter(f.header, lambda h: NOT list_contains({_EXPECTED}, h))) = 0
         AND len(list_distinct(f.header)) = len(f.header) AS header_ok,
       list_sort(list_filter({_EXPECTED}, lambda h: NOT list_contains(f.header, h))) AS missing_headers,
       list_sort(list_distinct(list_filter(f.header, lambda h: NOT list_contains({_EXPECTED}, h)))) AS unexpected_headers,
       EXISTS (SELECT 1 FROM csv_drops o WHERE o.body = f.body
               AND (o.delivered_at < f.delivered_at OR (o.delivered_at = f.delivered_at AND o.file_name < f.file_name)))
         AS is_resend
FROM files f"""

_PROCESSED_FROM_DROPS = _PROCESSED_TEMPLATE.replace("__SOURCE__", "raw_drops")

_PUBLISHED_COUNTS = """
SELECT 'stg_repos' AS table_name, count(*) AS row_count FROM processed
UNION ALL SELECT 'int_language_stats', count(DISTINCT language) FROM processed
UNION ALL SELECT 'int_domain_language', count(*) FROM (SELECT DISTINCT domain, language FROM processed)
UNION ALL SELECT 'mart_kpis', 1
UNION ALL SELECT 'mart_domain', count(DISTINCT domain) FROM processed
UNION ALL SELECT 'mart_language', count(DISTINCT language) FROM processed
UNION ALL SELECT 'mart_owner_type', count(DISTINCT owner_type) FROM processed
UNION ALL SELECT 'mart_license', least(20, count(DISTINCT license)) FROM processed
UNION ALL SELECT 'mart_star_tier', count(DISTINCT star_tier) FROM processed
UNION ALL SELECT 'mart_creation_trend', count(*) FROM (SELECT DISTINCT created_year, created_quarter FROM processed
                                                     WHERE created_at IS NOT NULL)
UNION ALL SELECT 'mart_activity_by_domain', count(DISTINCT domain) FROM processed
UNION ALL SELECT 'mart_domain_language_matrix', count(DISTINCT domain) FROM processed
UNION ALL SELECT 'mart_top_repos', least(200, count(*)) FROM processed
UNION ALL SELECT 'mart_engagement', count(DISTINCT domain) FROM processed
UNION ALL SELECT 'mart_topics_frequency', least(100, (SELECT count(DISTINCT t) FROM (SELECT unnest(topics_list) AS t FROM processed)))
UNION ALL SELECT 'mart_default_branch', least(10, count(DISTINCT default_branch)) FROM processed"""

_LAYER = """CASE WHEN table_name = 'raw_repos' THEN 'raw' WHEN table_name = 'processed_repos' THEN 'processed'
            WHEN table_name = 'stg_repos' THEN 'staging' WHEN table_name LIKE 'int_%' THEN 'intermediate'
            ELSE 'mart' END"""

LOAD_STAGE = with_processed(_PUBLISHED_COUNTS)

REFRESH_ALL_LAYERS = f"""WITH {_PARSED.strip()},{_PROCESSED_FROM_DROPS},
counts AS (
  SELECT 'raw_repos' AS table_name, count(*) AS row_count FROM raw_drops
  UNION ALL SELECT 'processed_repos', count(*) FROM processed
  UNION ALL {_PUBLISHED_COUNTS.strip()}
)
SELECT {_LAYER} AS layer, table_name, row_count FROM counts"""

RESTART_AFTER_STOP = REFRESH_ALL_LAYERS

LATE_DELIVERY_BATCHES = """
SELECT source_file, rows, first_src_row, last_src_row, extracted_at, newest_before,
       coalesce(extracted_at < newest_before, false) AS is_late
FROM (SELECT *, max(extracted_at) OVER (ORDER BY first_src_row ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS newest_before
      FROM (SELECT source_file, count(*) AS rows, min(src_row) AS first_src_row, max(src_row) AS last_src_row,
                   max(extracted_at) AS extracted_at
            FROM repo_crawl GROUP BY source_file))"""

DUPLICATE_CONFLICTS = with_processed(f"""
SELECT full_name, count(*) AS copies, min(src_row) AS first_src_row, count(DISTINCT d) AS n_domains,
       count(DISTINCT s) AS n_star_values, count(DISTINCT d) > 1 OR count(DISTINCT s) > 1 AS conflicting
FROM (SELECT src_row, full_name, {_strip('domain')} AS d, CASE WHEN stars IS NOT NULL THEN {_count('stars')} END AS s
      FROM norm WHERE full_name IS NOT NULL)
GROUP BY full_name HAVING count(*) > 1""")

OWNER_CONCENTRATION = with_processed("""
SELECT CAST(rank() OVER (ORDER BY total_stars DESC) AS INTEGER) AS rank, owner_login, nb_repos, total_stars, nb_domains,
       total_stars * 100e0 / (SELECT sum(stars) FROM processed) AS stars_share_pct
FROM (SELECT owner_login, count(*) AS nb_repos, sum(stars) AS total_stars, count(DISTINCT domain) AS nb_domains
      FROM processed WHERE owner_login IS NOT NULL GROUP BY owner_login ORDER BY total_stars DESC, owner_login LIMIT 20)""")


REPO_HISTORY = with_processed("""
SELECT full_name, extracted_at AS valid_from, lead(extracted_at) OVER w AS valid_to,
       lead(extracted_at) OVER w IS NULL AS is_current, domain, language, stars, forks, license
FROM versions WINDOW w AS (PARTITION BY full_name ORDER BY extracted_at)""", f"""
own_firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY extracted_at, full_name ORDER BY src_row) AS rn FROM norm) WHERE rn = 1
),
states AS (
  SELECT full_name, extracted_at, {_strip('domain')} AS domain, {_strip("coalesce(language, 'Unknown')")} AS language,
         {_count('stars')} AS stars, {_count('forks')} AS forks, {_strip("coalesce(license, 'No License')")} AS license
  FROM own_firsts
  WHERE repo_name IS NOT NULL AND domain IS NOT NULL AND stars IS NOT NULL AND full_name IS NOT NULL
    AND {_count('stars')} >= 0 AND {_count('forks')} >= 0
),
versions AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY full_name ORDER BY extracted_at)
  QUALIFY lag(full_name) OVER w IS NULL OR (lag(domain) OVER w, lag(language) OVER w, lag(stars) OVER w, lag(forks) OVER w,
    lag(license) OVER w) IS DISTINCT FROM (domain, language, stars, forks, license)
)""")

TOPIC_PAIRS = with_processed("""
SELECT x.topic AS topic_a, y.topic AS topic_b, count(*) AS nb_repos, any_value(a.n) AS nb_a, any_value(b.n) AS nb_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(*) FROM cleaned) / (CAST(any_value(a.n) AS DOUBLE) * any_value(b.n)) AS lift
FROM has x JOIN has y ON x.src_row = y.src_row AND x.topic < y.topic
JOIN numbers a ON a.topic = x.topic JOIN numbers b ON b.topic = y.topic
GROUP BY x.topic, y.topic""", """
has AS (SELECT DISTINCT src_row, unnest(topics_list) AS topic FROM cleaned_topics),
numbers AS (SELECT topic, count(*) AS n FROM has GROUP BY topic)""")

DOMAIN_OVERLAP = with_processed("""
SELECT x.domain AS domain_a, y.domain AS domain_b, count(*) AS nb_shared,
       count_if(coalesce(c.domain = x.domain, false)) AS credited_a,
       count_if(coalesce(c.domain = y.domain, false)) AS credited_b,
       CAST(coalesce(sum(c.stars), 0) AS BIGINT) AS shared_stars
FROM lists x JOIN lists y ON x.full_name = y.full_name AND x.domain < y.domain
LEFT JOIN cleaned c ON c.full_name = x.full_name
GROUP BY x.domain, y.domain""", f"""
lists AS (SELECT DISTINCT full_name, {_strip('domain')} AS domain FROM norm WHERE full_name IS NOT NULL AND domain IS NOT NULL)""")
