"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Views carry the delivered tables' names. The expression builders mirror the
library's definitions: text read as numbers through DECIMAL(38,9) and
truncated, lenient ISO dates, rounding half away from zero on the decimal
value, and the 60-bit MD5 surrogate key. The run time is the library's
default run time.
"""

from __future__ import annotations

# Timestamps are returned as naive UTC values and dates are taken in UTC, whatever the session zone.
RUN_TS = "TIMESTAMP '2026-01-01 00:00:00'"
RUN_DATE = "DATE '2026-01-01'"


def text_int(c: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST(trim(CAST({c} AS VARCHAR)) AS DECIMAL(38,9))) AS INTEGER)"


def nan_null(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def lenient_date(c: str) -> str:
    month = f"lpad(coalesce(nullif(regexp_extract({c}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1), ''), '1'), 2, '0')"
    day = f"lpad(coalesce(nullif(regexp_extract({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), ''), '1'), 2, '0')"
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}})?)?([T ].*)?') "
            f"THEN TRY_CAST(substr({c}, 1, 4) || '-' || {month} || '-' || {day} AS DATE) END)")


def rnd(x: str, k: int) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38,9)), {k}) AS DOUBLE)"


def div(a: str, b: str) -> str:
    return f"(CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0))"


def key60(*parts: str) -> str:
    encoded = ", ".join(f"coalesce('v' || CAST({p} AS VARCHAR), 'n')" for p in parts)
    return f"CAST('0x' || substr(md5(concat_ws(chr(31), {encoded})), 1, 15) AS BIGINT)"


def count_if(cond: str) -> str:
    return f"CAST(coalesce(sum(CASE WHEN {cond} THEN 1 ELSE 0 END), 0) AS BIGINT)"


SILVER_DM_SQL = f"""
SELECT STUDYID, 'DM' AS DOMAIN, USUBJID, SUBJID, SITEID, {text_int('AGE')} AS AGE, AGEU, upper(SEX) AS SEX,
       upper(RACE) AS RACE, ETHNIC, COUNTRY, ARM, ARMCD, RFSTDTC, RFENDTC,
       {RUN_TS} AS PROCESSING_TS, {RUN_DATE} AS PROCESSING_DATE
FROM bronze_dm
WHERE USUBJID IS NOT NULL AND {text_int('AGE')} BETWEEN 0 AND 120 AND upper(SEX) IN ('M', 'F', 'U')
"""

SILVER_AE_SQL = f"""
SELECT STUDYID, 'AE' AS DOMAIN, USUBJID, {text_int('AESEQ')} AS AESEQ, AETERM, AEDECOD, AEBODSYS,
       upper(AESEV) AS AESEV, upper(AESER) AS AESER, AEREL, AEOUT, AESTDTC, AEENDTC,
       {RUN_TS} AS PROCESSING_TS, {RUN_DATE} AS PROCESSING_DATE
FROM bronze_ae
WHERE USUBJID IS NOT NULL AND AETERM IS NOT NULL
"""

SILVER_VS_SQL = f"""
SELECT STUDYID, 'VS' AS DOMAIN, USUBJID, TRY_CAST(VSSEQ AS INTEGER) AS VSSEQ, VSTESTCD, VSTEST, VSORRES, VSORRESU,
       {nan_null('VSSTRESN')} AS VSSTRESN, VSSTRESU, VSNRIND, TRY_CAST(VISITNUM AS INTEGER) AS VISITNUM, VISIT, VSDTC,
       {RUN_TS} AS PROCESSING_TS, {RUN_DATE} AS PROCESSING_DATE
FROM bronze_vs
WHERE USUBJID IS NOT NULL
"""

SILVER_LB_SQL = f"""
SELECT STUDYID, 'LB' AS DOMAIN, USUBJID, TRY_CAST(LBSEQ AS INTEGER) AS LBSEQ, LBTESTCD, LBTEST, LBORRES, LBORRESU,
       {nan_null('LBSTRESN')} AS LBSTRESN, LBSTRESU, LBNRIND, {nan_null('LBORNRLO')} AS LBORNRLO,
       {nan_null('LBORNRHI')} AS LBORNRHI, TRY_CAST(VISITNUM AS INTEGER) AS VISITNUM, VISIT, LBDTC,
       {RUN_TS} AS PROCESSING_TS, {RUN_DATE} AS PROCESSING_DATE
FROM bronze_lb
WHERE USUBJID IS NOT NULL
"""

_SURVIVOR_ORDER = ", ".join(
    f"{c} ASC NULLS LAST" for c in (
        "STUDYID", "DOMAIN", "SUBJID", "SITEID", "AGE", "AGEU", "SEX", "RACE", "ETHNIC", "COUNTRY", "ARM",
        "ARMCD", "RFSTDTC", "RFENDTC", "PROCESSING_DATE",
    )
)

DIM_SUBJECT_SQL = f"""
WITH dm AS ({SILVER_DM_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY USUBJID ORDER BY PROCESSING_TS DESC, {_SURVIVOR_ORDER}) AS rn FROM dm
)
SELECT {key60('USUBJID')} AS subject_key, USUBJID AS usubjid, STUDYID AS study_id, SUBJID AS subject_id,
       SITEID AS site_id, AGE AS age, SEX AS sex, RACE AS race, ETHNIC AS ethnicity, COUNTRY AS country,
       ARM AS treatment_arm, ARMCD AS treatment_arm_code, {lenient_date('RFSTDTC')} AS enrollment_date,
       {lenient_date('RFENDTC')} AS end_date, {RUN_TS} AS etl_timestamp
FROM ranked WHERE rn = 1
"""

# Common table expressions: dim (dim_subject), fae / fvs / flb (facts without row keys).
FACT_CTES = f"""
dim AS ({DIM_SUBJECT_SQL}),
sae AS ({SILVER_AE_SQL}),
svs AS ({SILVER_VS_SQL}),
slb AS ({SILVER_LB_SQL}),
fae AS (
  SELECT d.subject_key, a.USUBJID AS usubjid, a.AESEQ AS ae_sequence, a.AETERM AS ae_term,
         a.AEDECOD AS ae_preferred_term, a.AEBODSYS AS body_system, a.AESEV AS severity, a.AESER AS is_serious,
         a.AEREL AS relationship, a.AEOUT AS outcome, {lenient_date('a.AESTDTC')} AS start_date,
         {lenient_date('a.AEENDTC')} AS end_date,
         CAST({lenient_date('a.AEENDTC')} - {lenient_date('a.AESTDTC')} AS INTEGER) AS duration_days
  FROM sae a LEFT JOIN dim d ON a.USUBJID = d.usubjid
),
fvs AS (
  SELECT d.subject_key, v.USUBJID AS usubjid, v.VSTESTCD AS test_code, v.VSTEST AS test_name,
         v.VSSTRESN AS result_value, v.VSSTRESU AS result_unit, v.VSNRIND AS normal_range_indicator,
         v.VISITNUM AS visit_number, v.VISIT AS visit_name, {lenient_date('v.VSDTC')} AS measurement_date
  FROM svs v LEFT JOIN dim d ON v.USUBJID = d.usubjid
),
flb AS (
  SELECT d.subject_key, l.USUBJID AS usubjid, l.LBTESTCD AS test_code, l.LBTEST AS test_name,
         l.LBSTRESN AS result_value, l.LBSTRESU AS result_unit, l.LBNRIND AS normal_range_indicator,
         l.LBORNRLO AS normal_range_low, l.LBORNRHI AS normal_range_high, l.VISITNUM AS visit_number,
         l.VISIT AS visit_name, {lenient_date('l.LBDTC')} AS collection_date
  FROM slb l LEFT JOIN dim d ON l.USUBJID = d.usubjid
)
"""

DIM_SITE_SQL = f"""
WITH dim AS ({DIM_SUBJECT_SQL})
SELECT DISTINCT {key60('site_id', 'country')} AS site_key, site_id, country, {RUN_TS} AS etl_timestamp FROM dim
"""

SUMMARY_SUBJECTS_BY_SITE_SQL = f"""
WITH dim AS ({DIM_SUBJECT_SQL})
SELECT site_id, treatment_arm, count(*) AS subject_count, CAST(avg(age) AS DOUBLE) AS avg_age,
       min(age) AS min_age, max(age) AS max_age, {RUN_TS} AS etl_timestamp
FROM dim GROUP BY site_id, treatment_arm
"""

ENROLLMENT_SUMMARY_SQL = f"""
WITH dim AS ({DIM_SUBJECT_SQL})
SELECT site_id, treatment_arm, count(*) AS subject_count, {rnd('avg(age)', 1)} AS avg_age,
       min(age) AS min_age, max(age) AS max_age, {count_if("sex = 'M'")} AS male_count,
       {count_if("sex = 'F'")} AS female_count, min(enrollment_date) AS first_enrollment,
       max(enrollment_date) AS last_enrollment
FROM dim GROUP BY site_id, treatment_arm
ORDER BY site_id ASC NULLS LAST, treatment_arm ASC NULLS LAST
"""

_AE_JOINED = """
j AS (SELECT f.*, d.treatment_arm, d.site_id FROM fae f JOIN dim d ON f.subject_key = d.subject_key)
"""

AE_INCIDENCE_SQL = f"""
WITH {FACT_CTES}, {_AE_JOINED},
arms AS (SELECT treatment_arm, count(*) AS n FROM dim GROUP BY treatment_arm),
g AS (
  SELECT treatment_arm, ae_preferred_term, severity, count(*) AS event_count,
         count(DISTINCT usubjid) AS subjects_affected, avg(duration_days) AS avg_d
  FROM j GROUP BY treatment_arm, ae_preferred_term, severity HAVING count(*) >= 3
)
SELECT g.treatment_arm, g.ae_preferred_term, g.severity, CAST(g.event_count AS BIGINT) AS event_count,
       CAST(g.subjects_affected AS BIGINT) AS subjects_affected,
       {rnd(div('g.subjects_affected * 100', 'a.n'), 2)} AS pct_subjects_affected,
       {rnd('g.avg_d', 1)} AS avg_duration_days
FROM g LEFT JOIN arms a ON g.treatment_arm = a.treatment_arm
ORDER BY g.treatment_arm ASC NULLS LAST, g.event_count DESC
"""

AE_FREQUENCY_SQL = f"""
WITH {FACT_CTES}, {_AE_JOINED}
SELECT treatment_arm, ae_preferred_term, severity, CAST(count(*) AS BIGINT) AS event_count,
       CAST(count(DISTINCT usubjid) AS BIGINT) AS subjects_affected
FROM j GROUP BY treatment_arm, ae_preferred_term, severity
ORDER BY event_count DESC
"""

SERIOUS_AE_LISTING_SQL = f"""
WITH {FACT_CTES}, {_AE_JOINED}
SELECT usubjid, site_id, treatment_arm, ae_term, ae_preferred_term, body_system, severity, relationship, outcome,
       start_date, end_date, duration_days
FROM j WHERE is_serious = 'Y'
ORDER BY start_date DESC NULLS LAST
"""

VITAL_TRENDS_SQL = f"""
WITH {FACT_CTES},
j AS (SELECT f.*, d.treatment_arm FROM fvs f JOIN dim d ON f.subject_key = d.subject_key)
SELECT treatment_arm, test_code, test_name, visit_name, visit_number, CAST(count(*) AS BIGINT) AS measurement_count,
       {rnd('avg(result_value)', 2)} AS avg_value, {rnd('stddev_samp(result_value)', 2)} AS std_dev,
       min(result_value) AS min_value, max(result_value) AS max_value,
       {count_if("normal_range_indicator = 'HIGH'")} AS high_count,
       {count_if("normal_range_indicator = 'LOW'")} AS low_count
FROM j WHERE test_code IN ('SYSBP', 'DIABP', 'HR')
GROUP BY treatment_arm, test_code, test_name, visit_name, visit_number
ORDER BY treatment_arm ASC NULLS LAST, test_code ASC NULLS LAST, visit_number ASC NULLS LAST
"""

LAB_OUTLIERS_SQL = f"""
WITH {FACT_CTES},
j AS (
  SELECT f.*, d.treatment_arm, d.site_id,
         {rnd('''CASE WHEN f.normal_range_indicator = 'HIGH'
                   THEN (f.result_value - f.normal_range_high) / nullif(f.normal_range_high, 0) * 100
                   WHEN f.normal_range_indicator = 'LOW'
                   THEN (f.normal_range_low - f.result_value) / nullif(f.normal_range_low, 0) * 100 END''', 1)}
           AS pct_outside_range
  FROM flb f JOIN dim d ON f.subject_key = d.subject_key
  WHERE f.normal_range_indicator IN ('HIGH', 'LOW')
)
SELECT usubjid, site_id, treatment_arm, test_code, test_name, result_value, result_unit, normal_range_low,
       normal_range_high, normal_range_indicator, visit_name, collection_date, pct_outside_range
FROM j
ORDER BY abs(pct_outside_range) DESC NULLS LAST, usubjid ASC NULLS LAST, test_code ASC NULLS LAST,
         collection_date ASC NULLS LAST, result_value ASC NULLS LAST
LIMIT 100
"""

CHANGE_FROM_BASELINE_SQL = f"""
WITH {FACT_CTES},
pairs AS (
  SELECT usubjid, test_code,
         avg(CASE WHEN visit_name = 'BASELINE' THEN result_value END) AS baseline,
         avg(CASE WHEN visit_name = 'END OF TREATMENT' THEN result_value END) AS endpoint
  FROM fvs WHERE test_code IN ('SYSBP', 'DIABP') AND visit_name IN ('BASELINE', 'END OF TREATMENT')
  GROUP BY usubjid, test_code
  HAVING max(CASE WHEN visit_name = 'BASELINE' THEN 1 ELSE 0 END) = 1
     AND max(CASE WHEN visit_name = 'END OF TREATMENT' THEN 1 ELSE 0 END) = 1
)
SELECT d.treatment_arm, p.test_code, CAST(count(*) AS BIGINT) AS subject_count,
       {rnd('avg(p.baseline)', 1)} AS avg_baseline, {rnd('avg(p.endpoint)', 1)} AS avg_endpoint,
       {rnd('avg(p.endpoint - p.baseline)', 1)} AS avg_change,
       {rnd('avg((p.endpoint - p.baseline) / nullif(p.baseline, 0) * 100)', 1)} AS pct_change
FROM pairs p JOIN dim d ON p.usubjid = d.usubjid
GROUP BY d.treatment_arm, p.test_code
ORDER BY d.treatment_arm ASC NULLS LAST, p.test_code ASC NULLS LAST
"""

SITE_PERFORMANCE_SQL = f"""
WITH {FACT_CTES},
site AS (SELECT DISTINCT site_id, country FROM dim),
rows AS (
  SELECT s.site_id, s.country, d.usubjid, d.enrollment_date, d.end_date, f.usubjid AS ae_usubjid, f.is_serious
  FROM site s JOIN dim d ON s.site_id = d.site_id LEFT JOIN fae f ON f.subject_key = d.subject_key
)
SELECT site_id, country, CAST(count(DISTINCT usubjid) AS BIGINT) AS enrolled_subjects,
       {rnd(div('count(DISTINCT usubjid) * 30', 'max(enrollment_date) - min(enrollment_date)'), 2)}
         AS subjects_per_month,
       CAST(count(DISTINCT ae_usubjid) AS BIGINT) AS subjects_with_ae,
       {count_if("is_serious = 'Y'")} AS serious_ae_count,
       {rnd(div('count(DISTINCT CASE WHEN end_date IS NOT NULL THEN usubjid END) * 100', 'count(DISTINCT usubjid)'), 1)}
         AS completion_rate_pct
FROM rows GROUP BY site_id, country
ORDER BY enrolled_subjects DESC
"""


def _demographics(group: str, category: str, arm: str) -> str:
    n = "count(*)"
    return f"""
SELECT '{category}' AS category, {arm} AS treatment_arm, CAST({n} AS BIGINT) AS n, {rnd('avg(age)', 1)} AS age_mean,
       {rnd('stddev_samp(age)', 1)} AS age_sd, min(age) AS age_min, max(age) AS age_max,
       {count_if("sex = 'M'")} AS male_n, {rnd(div(count_if("sex = 'M'") + ' * 100', n), 1)} AS male_pct,
       {count_if("sex = 'F'")} AS female_n, {rnd(div(count_if("sex = 'F'") + ' * 100', n), 1)} AS female_pct,
       {count_if("race = 'WHITE'")} AS white_n, {rnd(div(count_if("race = 'WHITE'") + ' * 100', n), 1)} AS white_pct,
       {count_if("race = 'BLACK OR AFRICAN AMERICAN'")} AS black_n, {count_if("race = 'ASIAN'")} AS asian_n
FROM dim {group}
"""


DEMOGRAPHICS_TABLE_SQL = f"""
WITH dim AS ({DIM_SUBJECT_SQL})
SELECT * FROM (
  {_demographics('GROUP BY treatment_arm', 'All Subjects', 'treatment_arm')}
  UNION ALL
  {_demographics('', 'Total', "'ALL'")}
) ORDER BY category ASC NULLS LAST, treatment_arm ASC NULLS LAST
"""


def _completeness(label: str, table: str, a: str, b: str, c: str, incomplete: str) -> str:
    return f"""
SELECT '{label}' AS domain, CAST(count(*) AS BIGINT) AS total_records, {count_if('usubjid IS NULL')} AS null_usubjid,
       {count_if(f'{a} IS NULL')} AS null_age, {count_if(f'{b} IS NULL')} AS null_sex,
       {count_if(f'{c} IS NULL')} AS null_arm,
       {rnd(f"100 - {div(count_if(incomplete) + ' * 100', 'count(*)')}", 1)} AS completeness_pct
FROM {table}
"""


COMPLETENESS_REPORT_SQL = f"""
WITH {FACT_CTES}
{_completeness('Demographics (DM)', 'dim', 'age', 'sex', 'treatment_arm',
               'age IS NULL OR sex IS NULL OR treatment_arm IS NULL')}
UNION ALL
{_completeness('Adverse Events (AE)', 'fae', 'ae_term', 'severity', 'start_date', 'ae_term IS NULL OR severity IS NULL')}
UNION ALL
{_completeness('Vital Signs (VS)', 'fvs', 'test_code', 'result_value', 'measurement_date', 'result_value IS NULL')}
UNION ALL
{_completeness('Lab Results (LB)', 'flb', 'test_code', 'result_value', 'collection_date', 'result_value IS NULL')}
"""

STUDY_DASHBOARD_SQL = f"""
WITH {FACT_CTES}
SELECT (SELECT count(*) FROM dim) AS total_enrolled,
       (SELECT count(DISTINCT site_id) FROM dim) AS active_sites,
       (SELECT count(*) FROM fae) AS total_aes,
       (SELECT count(*) FROM fae WHERE is_serious = 'Y') AS total_saes,
       (SELECT count(DISTINCT usubjid) FROM fae WHERE is_serious = 'Y') AS subjects_with_sae,
       (SELECT count(*) FROM fvs) AS total_vital_signs,
       (SELECT count(*) FROM flb) AS total_lab_results,
       (SELECT count(*) FROM dim WHERE treatment_arm = 'PLACEBO') AS placebo_count,
       (SELECT count(*) FROM dim WHERE treatment_arm = 'TREATMENT_LOW') AS treatment_low_count,
       (SELECT count(*) FROM dim WHERE treatment_arm = 'TREATMENT_HIGH') AS treatment_high_count
"""

ARM_DISTRIBUTION_SQL = f"""
WITH dim AS ({DIM_SUBJECT_SQL}),
c AS (SELECT treatment_arm, count(*) AS subjects FROM dim GROUP BY treatment_arm)
SELECT treatment_arm, CAST(subjects AS BIGINT) AS subjects,
       {rnd(div('subjects * 100', 'sum(subjects) OVER ()'), 1)} AS share_pct
FROM c ORDER BY treatment_arm ASC NULLS LAST
"""

LAB_SAFETY_SIGNALS_SQL = f"""
WITH {FACT_CTES},
j AS (SELECT f.* FROM flb f JOIN dim d ON f.subject_key = d.subject_key),
base AS (SELECT usubjid, avg(result_value) AS b FROM j WHERE test_code = 'CREAT' AND visit_name = 'BASELINE'
         GROUP BY usubjid),
sig AS (
  SELECT DISTINCT usubjid, 'alt_gt_3x_uln' AS signal FROM j
    WHERE test_code = 'ALT' AND result_value > 3 * normal_range_high
  UNION
  SELECT DISTINCT j.usubjid, 'creat_gt_1_5x_baseline' FROM j JOIN base ON j.usubjid = base.usubjid
    WHERE j.test_code = 'CREAT' AND (j.visit_name IS NULL OR j.visit_name <> 'BASELINE') AND j.result_value > 1.5 * base.b
  UNION
  SELECT DISTINCT usubjid, 'hgb_lt_10' FROM j WHERE test_code = 'HGB' AND result_value < 10
),
arms AS (SELECT treatment_arm, count(*) AS arm_subjects FROM dim GROUP BY treatment_arm),
names AS (SELECT unnest(['alt_gt_3x_uln', 'creat_gt_1_5x_baseline', 'hgb_lt_10']) AS signal),
counts AS (
  SELECT d.treatment_arm, s.signal, count(DISTINCT s.usubjid) AS subjects
  FROM sig s JOIN dim d ON s.usubjid = d.usubjid GROUP BY d.treatment_arm, s.signal
)
SELECT a.treatment_arm, n.signal, CAST(coalesce(c.subjects, 0) AS BIGINT) AS subjects,
       CAST(a.arm_subjects AS BIGINT) AS arm_subjects,
       {rnd(div('coalesce(c.subjects, 0) * 100', 'a.arm_subjects'), 1)} AS pct
FROM arms a CROSS JOIN names n
LEFT JOIN counts c ON c.treatment_arm IS NOT DISTINCT FROM a.treatment_arm AND c.signal = n.signal
ORDER BY a.treatment_arm ASC NULLS LAST, n.signal
"""

CHANGE_BY_VISIT_SQL = f"""
WITH {FACT_CTES},
j AS (SELECT f.*, d.treatment_arm FROM fvs f JOIN dim d ON f.subject_key = d.subject_key
      WHERE f.test_code IN ('SYSBP', 'DIABP')),
base AS (SELECT usubjid, test_code, avg(result_value) AS b FROM j WHERE visit_name = 'BASELINE'
         GROUP BY usubjid, test_code),
g AS (
  SELECT j.test_code, j.visit_number, j.visit_name, j.treatment_arm,
         count(DISTINCT CASE WHEN j.result_value IS NOT NULL THEN j.usubjid END) AS n_subjects,
         avg(j.result_value) AS mean_value,
         avg(j.result_value - base.b) AS mean_change
  FROM j LEFT JOIN base ON j.usubjid = base.usubjid AND j.test_code = base.test_code
  GROUP BY j.test_code, j.visit_number, j.visit_name, j.treatment_arm
)
SELECT g.test_code, g.visit_number, g.visit_name, g.treatment_arm, CAST(g.n_subjects AS BIGINT) AS n_subjects,
       g.mean_value, g.mean_change, g.mean_change - p.mean_change AS diff_vs_placebo
FROM g LEFT JOIN g p ON p.treatment_arm = 'PLACEBO' AND p.test_code = g.test_code
  AND p.visit_number IS NOT DISTINCT FROM g.visit_number AND p.visit_name IS NOT DISTINCT FROM g.visit_name
ORDER BY g.test_code ASC NULLS LAST, g.visit_number ASC NULLS LAST, g.visit_name ASC NULLS LAST,
         g.treatment_arm ASC NULLS LAST
"""

_ARM_COLUMNS = """
CAST(count(DISTINCT CASE WHEN treatment_arm = 'PLACEBO' THEN {x} END) AS BIGINT) AS placebo,
CAST(count(DISTINCT CASE WHEN treatment_arm = 'TREATMENT_LOW' THEN {x} END) AS BIGINT) AS treatment_low,
CAST(count(DISTINCT CASE WHEN treatment_arm = 'TREATMENT_HIGH' THEN {x} END) AS BIGINT) AS treatment_high,
CAST(count(DISTINCT {x}) AS BIGINT) AS total
"""

_ARM_EVENT_COLUMNS = f"""
{count_if("treatment_arm = 'PLACEBO'")} AS placebo,
{count_if("treatment_arm = 'TREATMENT_LOW'")} AS treatment_low,
{count_if("treatment_arm = 'TREATMENT_HIGH'")} AS treatment_high,
CAST(count(*) AS BIGINT) AS total
"""

AE_CROSSTAB_SQL = f"""
WITH {FACT_CTES}, {_AE_JOINED}
SELECT * FROM (
  SELECT 'severity' AS section, severity AS label, {_ARM_EVENT_COLUMNS} FROM j GROUP BY severity
  UNION ALL
  SELECT 'term', ae_preferred_term, {_ARM_COLUMNS.format(x='usubjid')} FROM j GROUP BY ae_preferred_term
  UNION ALL
  SELECT 'serious_outcome', outcome, {_ARM_EVENT_COLUMNS} FROM j WHERE is_serious = 'Y' GROUP BY outcome
) ORDER BY section, label ASC NULLS LAST
"""

ENROLLMENT_VS_TARGET_SQL = f"""
WITH dim AS ({DIM_SUBJECT_SQL}),
e AS (SELECT site_id, count(*) AS enrolled FROM dim WHERE site_id IS NOT NULL GROUP BY site_id),
t AS (SELECT site_id, target_enrollment FROM site_targets WHERE site_id IS NOT NULL)
SELECT coalesce(e.site_id, t.site_id) AS site_id, CAST(coalesce(e.enrolled, 0) AS BIGINT) AS enrolled,
       CAST(t.target_enrollment AS INTEGER) AS target_enrollment,
       {rnd(div('coalesce(e.enrolled, 0) * 100', 't.target_enrollment'), 1)} AS pct_of_target
FROM e FULL OUTER JOIN t ON e.site_id = t.site_id
ORDER BY site_id ASC NULLS LAST
"""

DIM_DATE_SQL = f"""
WITH {FACT_CTES},
d AS (
  SELECT start_date AS d FROM fae UNION ALL SELECT end_date FROM fae
  UNION ALL SELECT measurement_date FROM fvs UNION ALL SELECT collection_date FROM flb
),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM d WHERE d IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS calendar_date FROM span
         WHERE lo IS NOT NULL),
h AS (SELECT holiday_date, list_sort(list_distinct(list(country))) AS c FROM holidays GROUP BY holiday_date)
SELECT CAST(year(calendar_date) * 10000 + month(calendar_date) * 100 + day(calendar_date) AS INTEGER) AS date_key,
       calendar_date, CAST(year(calendar_date) AS INTEGER) AS year, CAST(quarter(calendar_date) AS INTEGER) AS quarter,
       CAST(month(calendar_date) AS INTEGER) AS month, CAST(day(calendar_date) AS INTEGER) AS day,
       CAST(isodow(calendar_date) AS INTEGER) AS day_of_week, isodow(calendar_date) >= 6 AS is_weekend,
       coalesce(len(h.c), 0) > 0 AS is_holiday, coalesce(h.c, []) AS holiday_countries
FROM days LEFT JOIN h ON h.holiday_date = days.calendar_date
"""


def _rule_rows(domain_table: str, rules: list[tuple[str, str, str]], base: str) -> str:
    parts = []
    for name, severity, cond in rules:
        parts.append(f"""
SELECT '{name}' AS rule_name, '{severity}' AS severity, {count_if(cond)} = 0 AS passed,
       CAST(count(*) AS BIGINT) AS records_checked, {count_if(cond)} AS records_failed,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE {rnd(div(count_if(cond) + ' * 100', 'count(*)'), 2)} END
         AS failure_percentage
FROM {base}""")
    return " UNION ALL ".join(parts)


_DM_RULE_BASE = f"""(
  SELECT b.*, {text_int('b.AGE')} AS _age,
         (SELECT count(*) FROM bronze_dm x WHERE x.USUBJID IS NOT DISTINCT FROM b.USUBJID) AS _copies,
         substr(b.RFSTDTC, 1, 10) AS _head
  FROM bronze_dm b
)"""

_REAL_DATE = ("(regexp_full_match(_head, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND substr(_head, 1, 4) <> '0000' AND "
              "TRY_CAST(split_part(_head, '-', 1) || '-' || lpad(split_part(_head, '-', 2), 2, '0') || '-' || "
              "lpad(split_part(_head, '-', 3), 2, '0') AS DATE) IS NOT NULL)")

DM_RULE_CONDITIONS = [
    ("DM_001", "error", "_copies > 1"),
    ("DM_002", "error", "USUBJID IS NULL"),
    ("DM_003", "error", "coalesce(_age < 0 OR _age > 120, false)"),
    ("DM_004", "error", "SEX IS NULL OR upper(SEX) NOT IN ('M', 'F', 'U', 'UNDIFFERENTIATED')"),
    ("DM_005", "warning", "ARM IS NULL"),
    ("DM_006", "error", f"RFSTDTC IS NULL OR NOT coalesce({_REAL_DATE}, false)"),
]
RULES_DM_SQL = _rule_rows("bronze_dm", DM_RULE_CONDITIONS, _DM_RULE_BASE)

AE_RULE_CONDITIONS = [
    ("AE_001", "error", "USUBJID IS NULL"),
    ("AE_002", "error", "AETERM IS NULL"),
    ("AE_003", "error", "AESEV IS NULL OR upper(AESEV) NOT IN ('MILD', 'MODERATE', 'SEVERE')"),
    ("AE_004", "error", "AESER IS NULL OR upper(AESER) NOT IN ('Y', 'N')"),
    ("AE_005", "error", "coalesce(AEENDTC < AESTDTC, false)"),
]
_AE_BASE = "(SELECT * FROM bronze_ae)"
RULES_AE_SQL = _rule_rows("bronze_ae", AE_RULE_CONDITIONS, _AE_BASE)

_VS_BASE = f"(SELECT *, {nan_null('VSSTRESN')} AS _v FROM bronze_vs)"

VS_RULE_CONDITIONS = [
    ("VS_001", "error", "USUBJID IS NULL"),
    ("VS_002", "error", "VSTESTCD IS NULL"),
    ("VS_003", "warning", "coalesce(_v < 0, false)"),
    ("VS_004", "warning", "coalesce(VSTESTCD = 'HR' AND NOT (_v BETWEEN 20 AND 250), false) OR "
                          "coalesce(VSTESTCD = 'SYSBP' AND NOT (_v BETWEEN 50 AND 250), false) OR "
                          "coalesce(VSTESTCD = 'TEMP' AND NOT (_v BETWEEN 30 AND 45), false)"),
]
RULES_VS_SQL = _rule_rows("bronze_vs", VS_RULE_CONDITIONS, _VS_BASE)

_LB_BASE = f"(SELECT *, {nan_null('LBORNRLO')} AS _lo, {nan_null('LBORNRHI')} AS _hi FROM bronze_lb)"

LB_RULE_CONDITIONS = [
    ("LB_001", "error", "USUBJID IS NULL"),
    ("LB_002", "error", "LBTESTCD IS NULL"),
    ("LB_003", "warning", "coalesce(upper(LBNRIND) NOT IN ('LOW', 'NORMAL', 'HIGH', 'ABNORMAL'), false)"),
    ("LB_004", "error", "coalesce(_lo >= _hi, false)"),
]
RULES_LB_SQL = _rule_rows("bronze_lb", LB_RULE_CONDITIONS, _LB_BASE)

RANGE_INDICATOR_SQL = f"""
WITH b AS (SELECT _source_key, _line, LBTESTCD, {nan_null('LBSTRESN')} AS v, {nan_null('LBORNRLO')} AS lo,
                  {nan_null('LBORNRHI')} AS hi, LBNRIND FROM bronze_lb),
d AS (SELECT *, CASE WHEN v IS NULL THEN NULL WHEN lo IS NOT NULL AND v < lo THEN 'LOW'
                     WHEN hi IS NOT NULL AND v > hi THEN 'HIGH' ELSE 'NORMAL' END AS derived_nrind FROM b)
SELECT _source_key, _line, LBTESTCD, v AS LBSTRESN, lo AS LBORNRLO, hi AS LBORNRHI, LBNRIND, derived_nrind,
       coalesce(upper(trim(LBNRIND)) = derived_nrind, false) AS agrees
FROM d
"""

SOURCE_MAPPING_SQL = """
SELECT _source_key, _line, STUDYID || '-' || SITEID || '-' || SUBJID AS USUBJID,
       CASE WHEN upper(trim(SEX)) IN ('M', 'MALE') THEN 'M' WHEN upper(trim(SEX)) IN ('F', 'FEMALE') THEN 'F'
            ELSE 'U' END AS SEX
FROM bronze_dm
"""

AE_CODING_SQL = """
WITH t AS (SELECT * FROM (VALUES
  ('headache', 'NERVOUS SYSTEM DISORDERS'), ('dizziness', 'NERVOUS SYSTEM DISORDERS'),
  ('nausea', 'GASTROINTESTINAL DISORDERS'), ('diarrhea', 'GASTROINTESTINAL DISORDERS'),
  ('constipation', 'GASTROINTESTINAL DISORDERS'), ('fatigue', 'GENERAL DISORDERS'),
  ('peripheral edema', 'GENERAL DISORDERS'), ('insomnia', 'PSYCHIATRIC DISORDERS'),
  ('anxiety', 'PSYCHIATRIC DISORDERS'), ('depression', 'PSYCHIATRIC DISORDERS'),
  ('rash', 'SKIN AND SUBCUTANEOUS TISSUE DISORDERS'), ('back pain', 'MUSCULOSKELETAL DISORDERS'),
  ('arthralgia', 'MUSCULOSKELETAL DISORDERS'), ('upper respiratory infection', 'INFECTIONS AND INFESTATIONS'),
  ('hypertension', 'VASCULAR DISORDERS')) AS v(term, system))
SELECT a._source_key, a._line, upper(trim(a.AETERM)) AS lowest_term, t.system AS body_system,
       CASE WHEN coalesce(upper(a.AESEV) = 'SEVERE', false) OR coalesce(upper(a.AEOUT) = 'FATAL', false)
            THEN 'Y' ELSE 'N' END AS serious,
       CASE WHEN a.AEOUT IN ('RECOVERED/RESOLVED', 'RECOVERED/RESOLVED WITH SEQUELAE') THEN a.AEENDTC END
         AS end_date_kept
FROM bronze_ae a LEFT JOIN t ON lower(trim(a.AETERM)) = t.term
"""

STUDY_DAY_SQL = f"""
WITH dim AS ({DIM_SUBJECT_SQL}),
r AS (
  SELECT 'AE' AS domain, _source_key, _line, USUBJID, {lenient_date('AESTDTC')} AS event_date FROM bronze_ae
  UNION ALL SELECT 'VS', _source_key, _line, USUBJID, {lenient_date('VSDTC')} FROM bronze_vs
  UNION ALL SELECT 'LB', _source_key, _line, USUBJID, {lenient_date('LBDTC')} FROM bronze_lb
)
SELECT r.domain, r._source_key, r._line, r.USUBJID, r.event_date,
       CAST(r.event_date - d.enrollment_date + 1 AS INTEGER) AS study_day
FROM r LEFT JOIN dim d ON r.USUBJID = d.usubjid
"""

SEQUENCE_NUMBERS_SQL = f"""
WITH r AS (SELECT USUBJID, _source_key, _line, LBTESTCD, {lenient_date('LBDTC')} AS lab_date FROM bronze_lb
           WHERE USUBJID IS NOT NULL)
SELECT USUBJID, _source_key, _line, lab_date,
       CAST(row_number() OVER (PARTITION BY USUBJID ORDER BY lab_date ASC NULLS LAST, LBTESTCD ASC NULLS LAST,
                                _source_key ASC NULLS LAST, _line ASC NULLS LAST) AS INTEGER) AS derived_seq,
       CASE WHEN lab_date IS NOT NULL THEN CAST(dense_rank() OVER (PARTITION BY USUBJID, lab_date IS NULL
                                                                   ORDER BY lab_date) AS INTEGER) END
         AS derived_visitnum
FROM r
"""

ERASE_SUBJECTS_SQL = f"""
WITH dm AS ({SILVER_DM_SQL}),
e AS (SELECT DISTINCT upper(trim(usubjid)) AS k FROM erasure_requests WHERE status = 'approved')
SELECT dm.* FROM dm WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.k = upper(trim(dm.USUBJID)))
"""

KEY_INTEGRITY_SQL = f"""
WITH dm AS ({SILVER_DM_SQL}), ae AS ({SILVER_AE_SQL}), vs AS ({SILVER_VS_SQL}), lb AS ({SILVER_LB_SQL})
SELECT 'DM' AS domain, 'duplicate_key' AS issue, USUBJID AS key_value, CAST(count(*) AS BIGINT) AS occurrences
  FROM dm WHERE USUBJID IS NOT NULL GROUP BY USUBJID HAVING count(*) > 1
UNION ALL
SELECT 'AE', 'duplicate_key', USUBJID || '|' || CAST(AESEQ AS VARCHAR), count(*)
  FROM ae WHERE USUBJID IS NOT NULL AND AESEQ IS NOT NULL GROUP BY USUBJID, AESEQ HAVING count(*) > 1
UNION ALL
SELECT 'VS', 'duplicate_key', USUBJID || '|' || CAST(VSSEQ AS VARCHAR), count(*)
  FROM vs WHERE USUBJID IS NOT NULL AND VSSEQ IS NOT NULL GROUP BY USUBJID, VSSEQ HAVING count(*) > 1
UNION ALL
SELECT 'LB', 'duplicate_key', USUBJID || '|' || CAST(LBSEQ AS VARCHAR), count(*)
  FROM lb WHERE USUBJID IS NOT NULL AND LBSEQ IS NOT NULL GROUP BY USUBJID, LBSEQ HAVING count(*) > 1
UNION ALL
SELECT 'AE', 'orphan_subject', USUBJID, count(*) FROM ae WHERE USUBJID NOT IN (SELECT USUBJID FROM dm) GROUP BY USUBJID
UNION ALL
SELECT 'VS', 'orphan_subject', USUBJID, count(*) FROM vs WHERE USUBJID NOT IN (SELECT USUBJID FROM dm) GROUP BY USUBJID
UNION ALL
SELECT 'LB', 'orphan_subject', USUBJID, count(*) FROM lb WHERE USUBJID NOT IN (SELECT USUBJID FROM dm) GROUP BY USUBJID
"""

AE_DATE_CONSISTENCY_SQL = f"""
WITH {FACT_CTES}
SELECT f.usubjid, f.ae_sequence, f.ae_term, f.start_date, d.enrollment_date,
       CAST(d.enrollment_date - f.start_date AS INTEGER) AS days_before
FROM fae f JOIN dim d ON f.usubjid = d.usubjid
WHERE f.start_date IS NOT NULL AND d.enrollment_date IS NOT NULL AND f.start_date < d.enrollment_date
"""

SCHEMA_FINGERPRINT_SQL = """
SELECT contract_name, version,
       substr(md5('[' || array_to_string(list_transform(columns, lambda c: '["' || c.name || '", "' || c.dtype || '", ' ||
              CASE WHEN c.nullable THEN 'true' ELSE 'false' END || ']'), ', ') || ']'), 1, 8) AS schema_hash
FROM contract_specs
"""

OBSERVED_SCHEMAS_SQL = """
SELECT object_key,
       CASE WHEN starts_with(object_key, 'landing/') AND len(string_split(object_key, '/')) >= 4
            THEN upper(string_split(object_key, '/')[3]) END AS domain,
       CAST(ordinal AS INTEGER) AS ordinal, column_name,
       CASE WHEN lower(data_type) IN ('tinyint', 'smallint', 'int', 'integer', 'bigint', 'long') THEN 'int64'
            WHEN lower(data_type) IN ('float', 'double', 'real') THEN 'float64'
            WHEN lower(data_type) IN ('string', 'varchar') THEN 'string'
            WHEN lower(data_type) IN ('date', 'timestamp') THEN 'datetime64'
            WHEN lower(data_type) = 'boolean' THEN 'boolean'
            ELSE data_type END AS observed_type
FROM delivery_columns
"""

LINEAGE_EDGES_SQL = """
SELECT DISTINCT event_id, 'input' AS role, coalesce(a.location, '') AS location
  FROM (SELECT event_id, unnest(input_assets) AS a FROM lineage_log)
UNION
SELECT DISTINCT event_id, 'output', coalesce(a.location, '')
  FROM (SELECT event_id, unnest(output_assets) AS a FROM lineage_log)
"""

LINEAGE_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM lineage_log)
SELECT event_id, event_type, CAST(timestamp AS TIMESTAMP) AS event_time, triggered_by,
       CAST(len(input_assets) AS INTEGER) AS n_inputs, CAST(len(output_assets) AS INTEGER) AS n_outputs,
       CAST(coalesce(list_sum(list_transform(input_assets, lambda a: coalesce(a.record_count, 0))), 0) AS BIGINT)
         AS records_in,
       CAST(coalesce(list_sum(list_transform(output_assets, lambda a: coalesce(a.record_count, 0))), 0) AS BIGINT)
         AS records_out,
       CAST(records_rejected AS BIGINT) AS records_rejected, validation_status,
       CAST(duration_seconds AS DOUBLE) AS duration_seconds
FROM e
"""

FRESHNESS_SLO_SQL = """
WITH o AS (
  SELECT coalesce(CASE WHEN starts_with(object_key, 'landing/') AND len(string_split(object_key, '/')) >= 4
                       THEN upper(string_split(object_key, '/')[3]) END, 'UNKNOWN') AS domain,
         CAST(timezone('UTC', last_modified) AS DATE) AS arrival_date, last_modified
  FROM landing_objects
),
f AS (SELECT domain, arrival_date, timezone('UTC', min(last_modified)) AS actual_arrival FROM o
       GROUP BY domain, arrival_date)
SELECT domain, arrival_date, (CAST(arrival_date AS TIMESTAMP) + INTERVAL 8 HOUR) AS expected_arrival,
       actual_arrival,
       CAST(trunc((epoch_us(actual_arrival) - epoch_us((CAST(arrival_date AS TIMESTAMP) + INTERVAL 8 HOUR)))
                  / 60000000.0) AS BIGINT) AS latency_minutes,
       CAST(CASE domain WHEN 'DM' THEN 240 WHEN 'AE' THEN 120 WHEN 'VS' THEN 60 WHEN 'LB' THEN 60 ELSE 240 END
            AS INTEGER) AS slo_minutes,
       trunc((epoch_us(actual_arrival) - epoch_us((CAST(arrival_date AS TIMESTAMP) + INTERVAL 8 HOUR)))
             / 60000000.0)
         <= CASE domain WHEN 'DM' THEN 240 WHEN 'AE' THEN 120 WHEN 'VS' THEN 60 WHEN 'LB' THEN 60 ELSE 240 END
         AS freshness_slo_met
FROM f
"""


def _silver_dm_with_provenance() -> str:
    return SILVER_DM_SQL.replace(
        "{RUN_TS} AS PROCESSING_TS", "_source_key, _line, _ingested_at, {RUN_TS} AS PROCESSING_TS"
    ).replace("RFENDTC,\n       " + RUN_TS, "RFENDTC, _source_key, _line, _ingested_at,\n       " + RUN_TS)


SILVER_DEDUP_SQL = f"""
WITH k AS ({_silver_dm_with_provenance()}),
r AS (SELECT *, row_number() OVER (PARTITION BY USUBJID ORDER BY _ingested_at DESC, _source_key DESC, _line DESC)
        AS rn FROM k)
SELECT USUBJID, STUDYID, SUBJID, SITEID, AGE, SEX, RACE, ETHNIC, COUNTRY, ARM, ARMCD, RFSTDTC, RFENDTC,
       _source_key, timezone('UTC', _ingested_at) AS _ingested_at
FROM r WHERE rn = 1
"""

SUBJECT_IDENTIFIERS_SQL = """
WITH n AS (SELECT *, TRY_CAST(trim(SUBJID) AS DECIMAL(38,9)) AS d FROM bronze_dm)
SELECT _source_key, _line,
       CASE WHEN STUDYID IS NOT NULL AND SITEID IS NOT NULL AND d = floor(d) AND TRY_CAST(d AS BIGINT) IS NOT NULL
            THEN STUDYID || '-' || SITEID || '-' || printf('%04d', CAST(d AS BIGINT)) END AS USUBJID,
       CASE ARM WHEN 'PLACEBO' THEN 'PBO' WHEN 'TREATMENT_LOW' THEN 'TRT_L' WHEN 'TREATMENT_HIGH' THEN 'TRT_H'
                ELSE substr(ARM, 1, 5) END AS ARMCD,
       ARM AS ACTARM
FROM n
"""

STANDARDIZE_RESULTS_SQL = f"""
WITH d AS (SELECT * FROM (VALUES
  ('ALT', 'U/L', 7.0, 56.0, 1), ('AST', 'U/L', 10.0, 40.0, 1), ('CREAT', 'mg/dL', 0.7, 1.3, 2),
  ('GLUC', 'mg/dL', 70.0, 100.0, 1), ('HGB', 'g/dL', 12.0, 17.5, 1), ('WBC', '10^9/L', 4.5, 11.0, 1),
  ('PLT', '10^9/L', 150.0, 400.0, 1), ('SODIUM', 'mmol/L', 136.0, 145.0, 1), ('POTASSIUM', 'mmol/L', 3.5, 5.0, 1),
  ('CHOL', 'mg/dL', 0.0, 200.0, 1)) AS v(code, unit, lo, hi, digits)),
l AS (SELECT _source_key, _line, upper(trim(LBTESTCD)) AS test_code, {nan_null('LBSTRESN')} AS v FROM bronze_lb)
SELECT l._source_key, l._line, l.test_code,
       CASE WHEN d.digits = 2 THEN {rnd('l.v', 2)} WHEN d.digits = 1 THEN {rnd('l.v', 1)} END AS std_value,
       d.unit AS std_unit, CAST(d.lo AS DOUBLE) AS std_low, CAST(d.hi AS DOUBLE) AS std_high,
       CAST(CASE WHEN d.digits = 2 THEN {rnd('l.v', 2)} WHEN d.digits = 1 THEN {rnd('l.v', 1)} END AS VARCHAR)
         AS std_text
FROM l LEFT JOIN d ON l.test_code = d.code
"""

DEIDENTIFY_SQL = f"""
WITH dim AS ({DIM_SUBJECT_SQL}),
s AS (SELECT site_id, any_value(region) AS region FROM site_targets GROUP BY site_id)
SELECT sha256('made-up test salt' || chr(31) || d.usubjid || chr(31) || 'made-up test salt') AS subject_token,
       d.age, d.sex, d.race, d.treatment_arm, s.region
FROM dim d LEFT JOIN s ON d.site_id = s.site_id
"""

CONTRACT_REGISTRY_SQL = """
WITH v AS (
  SELECT *, list_transform(string_split(version, '.'), lambda p: coalesce(TRY_CAST(regexp_extract(p, '([0-9]+)', 1) AS INTEGER), 0)) AS vk
  FROM contract_specs
),
m AS (SELECT contract_name, max(vk) AS top FROM v GROUP BY contract_name),
e AS (SELECT v.*, v.vk = m.top AS latest, generate_subscripts(v.columns, 1) AS pos, unnest(v.columns) AS c
      FROM v JOIN m USING (contract_name))
SELECT contract_name, version, domain, compatibility_mode, latest, CAST(pos AS INTEGER) AS position,
       c.name AS column_name, c.dtype AS dtype, c.nullable AS nullable, c."unique" AS is_unique,
       c.allowed_values AS allowed_values, CAST(c.min_value AS DOUBLE) AS min_value,
       CAST(c.max_value AS DOUBLE) AS max_value, c.pattern AS pattern
FROM e
"""

_LATEST_CONTRACT_COLUMNS = """
latest_cols AS (
  SELECT * FROM (
    SELECT domain, compatibility_mode, version, contract_name,
           list_transform(string_split(version, '.'), lambda p: coalesce(TRY_CAST(regexp_extract(p, '([0-9]+)', 1) AS INTEGER), 0)) AS vk,
           columns
    FROM contract_specs
  ) QUALIFY row_number() OVER (PARTITION BY domain ORDER BY vk DESC) = 1
),
contract_cols AS (
  SELECT domain, compatibility_mode, contract_name, version AS contract_version, c.name AS column_name,
         c.dtype AS dtype, c.nullable AS nullable, c."unique" AS is_unique, c.allowed_values AS allowed_values,
         c.min_value AS min_value, c.max_value AS max_value, c.pattern AS pattern
  FROM (SELECT *, unnest(columns) AS c FROM latest_cols)
)
"""

SCHEMA_DRIFT_SQL = f"""
WITH obs AS ({OBSERVED_SCHEMAS_SQL}),
{_LATEST_CONTRACT_COLUMNS},
files AS (SELECT DISTINCT o.object_key, o.domain, c.compatibility_mode FROM obs o
          JOIN (SELECT DISTINCT domain, compatibility_mode FROM contract_cols) c ON o.domain = c.domain),
expected AS (SELECT f.object_key, c.column_name, c.dtype FROM files f JOIN contract_cols c ON f.domain = c.domain),
seen AS (SELECT o.object_key, o.column_name, o.observed_type FROM obs o JOIN files f ON o.object_key = f.object_key),
b AS (
  SELECT coalesce(e.object_key, s.object_key) AS object_key, coalesce(e.column_name, s.column_name) AS column_name,
         e.dtype, s.observed_type
  FROM expected e FULL OUTER JOIN seen s ON e.object_key = s.object_key AND e.column_name = s.column_name
),
c AS (
  SELECT b.*, f.compatibility_mode AS mode,
         CASE WHEN b.dtype IS NULL THEN 'added' WHEN b.observed_type IS NULL THEN 'removed'
              WHEN b.dtype <> b.observed_type AND NOT (b.observed_type = 'int64' AND b.dtype = 'float64')
              THEN 'type_changed' END AS change_type
  FROM b JOIN files f ON b.object_key = f.object_key
)
SELECT object_key, change_type, column_name, dtype AS old_value, observed_type AS new_value,
       CASE change_type WHEN 'added' THEN mode = 'forward' WHEN 'removed' THEN mode IN ('backward', 'full')
            ELSE true END AS is_breaking
FROM c WHERE change_type IS NOT NULL
"""

LINEAGE_ASSETS_SQL = """
WITH a AS (
  SELECT event_id, unnest(input_assets) AS x FROM lineage_log
  UNION ALL SELECT event_id, unnest(output_assets) FROM lineage_log
)
SELECT coalesce(x.location, '') AS location, substr(md5(coalesce(x.location, '')), 1, 12) AS asset_id,
       regexp_extract(coalesce(x.location, ''), '([^/]*)$', 1) AS name, 'file' AS asset_type, min(x.layer) AS layer,
       CAST(count(DISTINCT event_id) AS BIGINT) AS event_count
FROM a GROUP BY coalesce(x.location, '')
"""


def _lineage_search(attach_role: str, next_role: str, depth: int = 10) -> str:
    return f"""
WITH RECURSIVE e AS ({LINEAGE_EDGES_SQL}),
att AS (SELECT event_id, location FROM e WHERE role = '{attach_role}'),
nxt AS (SELECT event_id, location FROM e WHERE role = '{next_role}'),
step AS (SELECT DISTINCT a.location AS from_loc, n.location AS to_loc FROM att a JOIN nxt n ON a.event_id = n.event_id),
walk(seed, location, distance) AS (
  SELECT DISTINCT location, location, 0 FROM e WHERE location <> ''
  UNION
  SELECT w.seed, s.to_loc, w.distance + 1 FROM walk w JOIN step s ON w.location = s.from_loc WHERE w.distance < {depth}
),
best AS (SELECT seed, location, min(distance) AS distance FROM walk GROUP BY seed, location)
SELECT b.seed, CAST(b.distance AS INTEGER) AS distance, b.location, a.event_id
FROM best b JOIN att a ON a.location = b.location
"""


LINEAGE_UPSTREAM_SQL = _lineage_search("output", "input")
LINEAGE_DOWNSTREAM_SQL = _lineage_search("input", "output")

_NOTICE_RECORDS = """
r AS (
  SELECT notice_id, CAST(generate_subscripts(Records, 1) - 1 AS INTEGER) AS record_index, unnest(Records) AS x
  FROM storage_notices
),
m0 AS (
  SELECT notice_id, record_index, x.s3.bucket.name AS bucket, x.s3.object.key AS raw_key,
         x.s3.object.size AS raw_size, x.eventTime AS event_time,
         coalesce(url_decode(replace(x.s3.object.key, '+', ' ')), x.s3.object.key) AS source_key
  FROM r
),
m1 AS (
  SELECT m0.*, CAST(coalesce(raw_size, 0) AS BIGINT) AS size_bytes,
         regexp_extract(source_key, '([^/]*)$', 1) AS filename,
         (len(string_split(source_key, '/')) >= 4 AND string_split(source_key, '/')[1] = 'landing') AS landing_path,
         EXISTS (SELECT 1 FROM landing_objects o WHERE o.object_key = m0.source_key) AS present
  FROM m0
),
m2 AS (
  SELECT m1.*, CASE WHEN contains(filename, '.') THEN lower(regexp_extract(filename, '\\.([^.]*)$', 1)) ELSE '' END
           AS file_extension
  FROM m1
),
manifest AS (
  SELECT m2.*,
         CASE WHEN size_bytes > 5368709120 THEN 'too large' WHEN size_bytes = 0 THEN 'empty'
              WHEN file_extension NOT IN ('csv', 'parquet', 'json', 'xml') THEN 'type'
              WHEN NOT present THEN 'missing' END AS reason_code
  FROM m2
)
"""

INGESTION_OUTCOME_SQL = f"""
WITH {_NOTICE_RECORDS},
per AS (SELECT notice_id, count(*) AS processed, sum(CASE WHEN reason_code IS NULL THEN 1 ELSE 0 END) AS ok
        FROM manifest GROUP BY notice_id)
SELECT n.notice_id, CAST(coalesce(p.processed, 0) AS INTEGER) AS processed,
       CAST(coalesce(p.ok, 0) AS INTEGER) AS successful,
       CAST(coalesce(p.processed, 0) - coalesce(p.ok, 0) AS INTEGER) AS failed,
       CAST(CASE WHEN coalesce(p.processed, 0) - coalesce(p.ok, 0) > 0 THEN 207 ELSE 200 END AS INTEGER)
         AS status_code
FROM storage_notices n LEFT JOIN per p ON n.notice_id = p.notice_id
"""

_ID = ("concat_ws(chr(31), coalesce('v' || bucket, 'n'), coalesce('v' || raw_key, 'n'), "
       "coalesce('v' || CAST(raw_size AS VARCHAR), 'n'), coalesce('v' || event_time, 'n'))")
_UUID = (f"substr(md5({_ID}), 1, 8) || '-' || substr(md5({_ID}), 9, 4) || '-' || substr(md5({_ID}), 13, 4) || '-' || "
         f"substr(md5({_ID}), 17, 4) || '-' || substr(md5({_ID}), 21, 12)")

INGESTION_LINEAGE_SQL = f"""
WITH {_NOTICE_RECORDS}
SELECT {_UUID} AS ingestion_id, source_key,
       'bronze/' || CASE WHEN landing_path THEN string_split(source_key, '/')[2] ELSE 'unknown' END || '/' ||
       CASE WHEN landing_path THEN string_split(source_key, '/')[3] ELSE 'unknown' END ||
       '/year=2026/month=01/day=01/' || {_UUID} || '_' || filename AS bronze_key,
       'source_file' AS upstream_type, 's3://' || bucket || '/' || source_key AS upstream_location,
       CAST(0 AS INTEGER) AS downstream_count, '2026' AS lineage_year, '01' AS lineage_month
FROM manifest WHERE reason_code IS NULL
"""

INCREMENTAL_LANDING_SQL = """
WITH o AS (
  SELECT *, regexp_extract(object_key, '([^/]*)$', 1) AS filename,
         (len(string_split(object_key, '/')) >= 4 AND string_split(object_key, '/')[1] = 'landing') AS landing_path
  FROM landing_objects
),
a AS (
  SELECT * FROM o
  WHERE size_bytes BETWEEN 1 AND 5368709120
    AND (CASE WHEN contains(filename, '.') THEN lower(regexp_extract(filename, '\\.([^.]*)$', 1)) ELSE '' END)
        IN ('csv', 'parquet', 'json', 'xml')
),
rows AS (
  SELECT _source_key, count(*) AS n FROM (
    SELECT _source_key FROM bronze_dm UNION ALL SELECT _source_key FROM bronze_ae
    UNION ALL SELECT _source_key FROM bronze_vs UNION ALL SELECT _source_key FROM bronze_lb
  ) GROUP BY _source_key
)
SELECT a.object_key, CASE WHEN landing_path THEN string_split(object_key, '/')[2] ELSE 'unknown' END AS source_system,
       CASE WHEN landing_path THEN string_split(object_key, '/')[3] ELSE 'unknown' END AS domain,
       a.size_bytes, timezone('UTC', a.last_modified) AS arrived_at, CAST(coalesce(rows.n, 0) AS BIGINT) AS rows_ingested
FROM a LEFT JOIN rows ON rows._source_key = a.object_key
"""


# Bronze column lists (provenance excluded) and the double-typed columns among them.
BRONZE_COLUMNS = {
    "DM": ("STUDYID", "DOMAIN", "USUBJID", "SUBJID", "SITEID", "AGE", "AGEU", "SEX", "RACE", "ETHNIC", "COUNTRY",
           "ARM", "ARMCD", "RFSTDTC", "RFENDTC", "DTHDTC", "DTHFL", "DMDY"),
    "AE": ("STUDYID", "DOMAIN", "USUBJID", "AESEQ", "AETERM", "AEDECOD", "AEBODSYS", "AESEV", "AESER", "AEREL",
           "AEOUT", "AESTDTC", "AEENDTC", "AEACN"),
    "VS": ("STUDYID", "DOMAIN", "USUBJID", "VSSEQ", "VSTESTCD", "VSTEST", "VSORRES", "VSORRESU", "VSSTRESN",
           "VSSTRESC", "VSSTRESU", "VSNRIND", "VSORNRLO", "VSORNRHI", "VISITNUM", "VISIT", "VSDTC", "VSPOS", "VSTPT",
           "VSBLFL", "EPOCH"),
    "LB": ("STUDYID", "DOMAIN", "USUBJID", "LBSEQ", "LBTESTCD", "LBTEST", "LBORRES", "LBORRESU", "LBSTRESN",
           "LBSTRESC", "LBSTRESU", "LBNRIND", "LBORNRLO", "LBORNRHI", "VISITNUM", "VISIT", "LBDTC", "LBSPEC",
           "LBMETHOD", "LBCAT", "LBFAST", "LBBLFL", "EPOCH", "LBREFID", "LBNAM", "LBCOMM"),
}
DOUBLE_COLUMNS = {"VSSTRESN", "VSORNRLO", "VSORNRHI", "LBSTRESN", "LBORNRLO", "LBORNRHI"}
BRONZE_TABLE = {"DM": "bronze_dm", "AE": "bronze_ae", "VS": "bronze_vs", "LB": "bronze_lb"}
DOMAIN_KEYS = {"DM": ("USUBJID",), "AE": ("USUBJID", "AESEQ"), "VS": ("USUBJID", "VSSEQ"), "LB": ("USUBJID", "LBSEQ")}


def _as_text(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE CAST({c} AS VARCHAR) END" if c in DOUBLE_COLUMNS \
        else f"CAST({c} AS VARCHAR)"


def _cells(domain: str) -> str:
    cols = BRONZE_COLUMNS[domain]
    select = ", ".join(f"{_as_text(c)} AS {c}" for c in cols)
    return (f"SELECT '{domain}' AS domain, _source_key, value, column_name FROM "
            f"(SELECT _source_key, {select} FROM {BRONZE_TABLE[domain]}) "
            f"UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(cols)}))")


_FILE_CHECKS = f"""
{_LATEST_CONTRACT_COLUMNS},
cells AS ({" UNION ALL ".join(_cells(d) for d in ("DM", "AE", "VS", "LB"))}),
files AS (
  SELECT DISTINCT object_key,
         CASE WHEN starts_with(object_key, 'landing/') AND len(string_split(object_key, '/')) >= 4
              THEN upper(string_split(object_key, '/')[3]) END AS domain
  FROM delivery_columns
),
listed AS (SELECT DISTINCT object_key, column_name FROM delivery_columns),
counted AS (
  SELECT x._source_key AS object_key, x.column_name, any_value(cc.nullable) AS nullable,
         any_value(cc.is_unique) AS is_unique, any_value(cc.allowed_values) IS NOT NULL AS has_allowed,
         (any_value(cc.min_value) IS NOT NULL OR any_value(cc.max_value) IS NOT NULL) AS has_range,
         any_value(cc.pattern) AS pattern,
         {count_if('x.value IS NULL')} AS null_count,
         CAST(count(*) - count(DISTINCT x.value) - max(CASE WHEN x.value IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS duplicate_count,
         {count_if('x.value IS NOT NULL AND NOT list_contains(cc.allowed_values, x.value)')} AS invalid_count,
         {count_if('TRY_CAST(trim(x.value) AS DECIMAL(38,9)) < cc.min_value')} AS below_min,
         {count_if('TRY_CAST(trim(x.value) AS DECIMAL(38,9)) > cc.max_value')} AS above_max,
         {count_if("x.value IS NOT NULL AND NOT regexp_matches(x.value, '^(?:' || cc.pattern || ')')")} AS violations
  FROM cells x
  JOIN contract_cols cc ON cc.domain = x.domain AND cc.column_name = x.column_name
  JOIN files f ON f.object_key = x._source_key AND f.domain = x.domain
  JOIN listed l ON l.object_key = x._source_key AND l.column_name = x.column_name
  GROUP BY x._source_key, x.column_name
),
checks AS (
  SELECT l.object_key, l.column_name, cc.nullable, cc.is_unique, cc.allowed_values IS NOT NULL AS has_allowed,
         (cc.min_value IS NOT NULL OR cc.max_value IS NOT NULL) AS has_range, cc.pattern,
         coalesce(k.null_count, 0) AS null_count, coalesce(k.duplicate_count, 0) AS duplicate_count,
         coalesce(k.invalid_count, 0) AS invalid_count, coalesce(k.below_min, 0) AS below_min,
         coalesce(k.above_max, 0) AS above_max, coalesce(k.violations, 0) AS violations
  FROM listed l
  JOIN files f ON f.object_key = l.object_key
  JOIN contract_cols cc ON cc.domain = f.domain AND cc.column_name = l.column_name
  LEFT JOIN counted k ON k.object_key = l.object_key AND k.column_name = l.column_name
)
"""

CONTRACT_NOT_NULL_SQL = f"""
WITH {_FILE_CHECKS}
SELECT object_key, column_name, null_count FROM checks WHERE NOT nullable
"""

CONTRACT_UNIQUE_SQL = f"""
WITH {_FILE_CHECKS}
SELECT object_key, column_name, duplicate_count FROM checks WHERE is_unique
"""

CONTRACT_ALLOWED_VALUES_SQL = f"""
WITH {_FILE_CHECKS}
SELECT object_key, column_name, invalid_count FROM checks WHERE has_allowed
"""

CONTRACT_RANGE_SQL = f"""
WITH {_FILE_CHECKS}
SELECT object_key, column_name, below_min, above_max FROM checks WHERE has_range
"""

CONTRACT_PATTERN_SQL = f"""
WITH {_FILE_CHECKS}
SELECT object_key, column_name, pattern, violations FROM checks WHERE pattern IS NOT NULL
"""

_BRONZE_KEYS = " UNION ALL ".join(f"SELECT _source_key FROM {t}" for t in BRONZE_TABLE.values())

CONTRACT_GATE_SQL = f"""
WITH {_FILE_CHECKS},
drift AS ({SCHEMA_DRIFT_SQL}),
ch AS (SELECT object_key, count(*) AS schema_changes, {count_if('is_breaking')} AS breaking_changes
       FROM drift GROUP BY object_key),
fl AS (SELECT object_key, sum(CASE WHEN NOT nullable THEN null_count ELSE 0 END
                              + CASE WHEN is_unique THEN duplicate_count ELSE 0 END
                              + CASE WHEN has_allowed THEN invalid_count ELSE 0 END
                              + CASE WHEN has_range THEN below_min + above_max ELSE 0 END) AS failed_records
       FROM checks GROUP BY object_key),
tot AS (SELECT _source_key AS object_key, count(*) AS total_records FROM ({_BRONZE_KEYS}) GROUP BY _source_key),
gf AS (SELECT DISTINCT f.object_key, f.domain, c.contract_name, c.contract_version
       FROM files f JOIN (SELECT DISTINCT domain, contract_name, contract_version FROM contract_cols) c
       ON f.domain = c.domain),
g AS (
  SELECT gf.*, CAST(coalesce(ch.schema_changes, 0) AS BIGINT) AS schema_changes,
         CAST(coalesce(ch.breaking_changes, 0) AS BIGINT) AS breaking_changes,
         CAST(coalesce(tot.total_records, 0) AS BIGINT) AS total_records,
         CAST(coalesce(fl.failed_records, 0) AS BIGINT) AS failed_records
  FROM gf LEFT JOIN ch USING (object_key) LEFT JOIN fl USING (object_key) LEFT JOIN tot USING (object_key)
),
d AS (
  SELECT g.*, CASE WHEN breaking_changes > 0
                        OR coalesce(CAST(failed_records AS DOUBLE) / nullif(total_records, 0), 0) > 0.05
                   THEN 'quarantine' WHEN failed_records > 0 OR schema_changes > 0 THEN 'alert'
                   ELSE 'accept' END AS action
  FROM g
)
SELECT object_key, domain, contract_name, contract_version, schema_changes, breaking_changes, total_records,
       failed_records, action, action <> 'quarantine' AS is_valid
FROM d
"""


def _domain_rows(domain: str) -> str:
    """Per Bronze row of a domain: arrival day, file, error and any-rule failure, null cells, key."""
    conditions = {"DM": DM_RULE_CONDITIONS, "AE": AE_RULE_CONDITIONS, "VS": VS_RULE_CONDITIONS,
                  "LB": LB_RULE_CONDITIONS}[domain]
    base = {"DM": _DM_RULE_BASE, "AE": _AE_BASE, "VS": _VS_BASE, "LB": _LB_BASE}[domain]
    errors = " OR ".join(f"({c})" for _, sev, c in conditions if sev == "error") or "false"
    anyfail = " OR ".join(f"({c})" for _, _, c in conditions)
    nulls = " + ".join(
        f"CASE WHEN {c} IS NULL{f' OR isnan({c})' if c in DOUBLE_COLUMNS else ''} THEN 1 ELSE 0 END"
        for c in BRONZE_COLUMNS[domain]
    )
    key = ", ".join(f"coalesce('v' || CAST({k} AS VARCHAR), 'n')" for k in DOMAIN_KEYS[domain])
    return (f"SELECT '{domain}' AS domain, CAST(timezone('UTC', _ingested_at) AS DATE) AS metric_date, _source_key, "
            f"coalesce({errors}, false) AS q, coalesce({anyfail}, false) AS f, {nulls} AS nulls, "
            f"concat_ws(chr(31), {key}) AS k, {len(BRONZE_COLUMNS[domain])} AS ncols FROM {base}")


DOMAIN_METRICS_SQL = f"""
WITH rows AS ({" UNION ALL ".join(_domain_rows(d) for d in ("DM", "AE", "VS", "LB"))}),
m AS (
  SELECT domain, metric_date, count(*) AS received, {count_if('q')} AS quarantined, {count_if('NOT f')} AS passed,
         sum(nulls) AS null_cells, any_value(ncols) AS ncols, count(DISTINCT k) AS keys
  FROM rows GROUP BY domain, metric_date
),
obs AS ({OBSERVED_SCHEMAS_SQL}),
drift AS ({SCHEMA_DRIFT_SQL.replace("WITH obs AS (" + OBSERVED_SCHEMAS_SQL + "),", "WITH")}),
per_file AS (SELECT object_key, count(*) AS n, {count_if('is_breaking')} AS b FROM drift GROUP BY object_key),
day_files AS (SELECT DISTINCT domain, metric_date, _source_key FROM rows),
sc AS (SELECT d.domain, d.metric_date, sum(p.n) AS n, sum(p.b) AS b FROM day_files d
       JOIN per_file p ON p.object_key = d._source_key GROUP BY d.domain, d.metric_date)
SELECT m.domain, m.metric_date, CAST(m.received AS BIGINT) AS records_received,
       CAST(m.received - m.quarantined AS BIGINT) AS records_processed, CAST(m.quarantined AS BIGINT) AS records_quarantined,
       {rnd(div('m.quarantined', 'greatest(m.received, 1)'), 4)} AS quarantine_rate,
       {rnd(div('m.passed', 'm.received'), 4)} AS validation_pass_rate,
       {rnd(div('m.null_cells', 'm.received * m.ncols'), 4)} AS null_rate,
       {rnd(div('m.received - m.keys', 'm.received'), 4)} AS duplicate_rate,
       CAST(coalesce(sc.n, 0) AS BIGINT) AS schema_changes_detected,
       CAST(coalesce(sc.b, 0) AS BIGINT) AS breaking_changes_detected
FROM m LEFT JOIN sc ON sc.domain = m.domain AND sc.metric_date = m.metric_date
"""

STREAMING_DOMAIN_METRICS_SQL = f"""
SELECT domain, metric_date, records_received, records_quarantined, records_processed, quarantine_rate
FROM ({DOMAIN_METRICS_SQL})
"""

WEEKLY_KPIS_SQL = f"""
WITH dm AS ({DOMAIN_METRICS_SQL}),
fr AS ({FRESHNESS_SLO_SQL}),
w AS (
  SELECT CAST(date_trunc('week', metric_date) AS DATE) AS period_start, sum(records_received) AS rec,
         sum(records_processed) AS proc, sum(records_quarantined) AS quar,
         sum(validation_pass_rate * records_received) AS weighted,
         {div(count_if('validation_pass_rate >= 0.98'), 'count(*)')} AS quality,
         sum(schema_changes_detected) AS sc, sum(breaking_changes_detected) AS bc
  FROM dm GROUP BY 1
),
f AS (SELECT CAST(date_trunc('week', arrival_date) AS DATE) AS period_start,
             {div(count_if('freshness_slo_met'), 'count(*)')} AS fresh FROM fr GROUP BY 1)
SELECT w.period_start, CAST(rec AS BIGINT) AS total_received, CAST(proc AS BIGINT) AS total_processed,
       CAST(quar AS BIGINT) AS total_quarantined, {rnd(f"coalesce({div('weighted', 'rec')}, 0)", 4)} AS pass_rate,
       {rnd('f.fresh', 4)} AS freshness_compliance, {rnd('quality', 4)} AS quality_slo_compliance,
       {rnd(div('quar', 'greatest(proc, 1)'), 4)} AS quarantine_rate,
       CAST(sc AS BIGINT) AS schema_changes, CAST(bc AS BIGINT) AS breaking_changes
FROM w LEFT JOIN f ON f.period_start = w.period_start
"""

QUALITY_ALERTS_SQL = f"""
WITH wk AS ({WEEKLY_KPIS_SQL}),
fr AS ({FRESHNESS_SLO_SQL}),
late AS (SELECT CAST(date_trunc('week', arrival_date) AS DATE) AS period_start,
                list_sort(list_distinct(list(domain))) AS late FROM fr WHERE NOT freshness_slo_met GROUP BY 1)
SELECT wk.period_start, 'freshness' AS alert_type, freshness_compliance AS value, coalesce(late.late, []) AS late_domains
  FROM wk LEFT JOIN late ON late.period_start = wk.period_start WHERE freshness_compliance < 0.95
UNION ALL
SELECT period_start, 'breaking_change', CAST(breaking_changes AS DOUBLE), [] FROM wk WHERE breaking_changes > 0
UNION ALL
SELECT period_start, 'quarantine', {div('total_quarantined', 'total_received')}, [] FROM wk
  WHERE {div('total_quarantined', 'total_received')} > 0.05
"""

QUALITY_TRENDS_SQL = f"""
WITH wk AS ({WEEKLY_KPIS_SQL}),
l AS (SELECT period_start, total_received, pass_rate, quarantine_rate,
             lag(total_received) OVER (ORDER BY period_start) AS pr, lag(pass_rate) OVER (ORDER BY period_start) AS pp,
             lag(quarantine_rate) OVER (ORDER BY period_start) AS pq FROM wk),
c AS (SELECT period_start, {div('total_received - pr', 'pr')} * 100 AS vol, (pass_rate - pp) * 100 AS qual,
             (quarantine_rate - pq) * 100 AS quar, pr IS NOT NULL AS has_prev FROM l)
SELECT period_start, {rnd('vol', 1)} AS volume_change_pct, {rnd('qual', 2)} AS quality_change,
       {rnd('quar', 1)} AS quarantine_change,
       CASE WHEN NOT has_prev OR vol IS NULL THEN NULL WHEN vol > 5 THEN 'increasing' WHEN vol < -5 THEN 'decreasing'
            ELSE 'stable' END AS volume_trend,
       CASE WHEN qual IS NULL THEN NULL WHEN qual > 0.5 THEN 'improving' WHEN qual < -0.5 THEN 'degrading'
            ELSE 'stable' END AS quality_trend
FROM c
"""

QUALITY_REPORT_SQL = f"""
WITH wk AS ({WEEKLY_KPIS_SQL}),
h AS (SELECT *, CASE WHEN pass_rate >= 0.98 AND freshness_compliance >= 0.95 THEN 'HEALTHY'
                     WHEN pass_rate >= 0.95 AND freshness_compliance >= 0.90 THEN 'WARNING' ELSE 'CRITICAL' END AS hs
      FROM wk)
SELECT period_start, 'pass_rate' AS kpi, pass_rate AS value, 0.98 AS target, coalesce(pass_rate >= 0.98, false) AS met,
       hs AS health_status FROM h
UNION ALL SELECT period_start, 'quarantine_rate', quarantine_rate, 0.05, coalesce(quarantine_rate < 0.05, false), hs FROM h
UNION ALL SELECT period_start, 'freshness_compliance', freshness_compliance, 0.95,
                 coalesce(freshness_compliance >= 0.95, false), hs FROM h
UNION ALL SELECT period_start, 'quality_slo_compliance', quality_slo_compliance, 0.95,
                 coalesce(quality_slo_compliance >= 0.95, false), hs FROM h
"""


def _profile(domain: str) -> str:
    table = BRONZE_TABLE[domain]
    cols = list(BRONZE_COLUMNS[domain]) + ["_source_key", "_line", "_ingested_at"]
    parts = []
    for c in cols:
        v = f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)" if c in DOUBLE_COLUMNS else c
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
                     f"CAST({len(cols)} AS INTEGER) AS column_count, {count_if(f'{v} IS NULL')} AS null_count, "
                     f"CAST(count(DISTINCT {v}) AS BIGINT) AS distinct_count FROM {table}")
    return " UNION ALL ".join(parts)


DATASET_PROFILE_SQL = " UNION ALL ".join(_profile(d) for d in ("DM", "AE", "VS", "LB"))


def _failed_ids(domain: str) -> str:
    conditions = {"DM": DM_RULE_CONDITIONS, "AE": AE_RULE_CONDITIONS, "VS": VS_RULE_CONDITIONS,
                  "LB": LB_RULE_CONDITIONS}[domain]
    base = {"DM": _DM_RULE_BASE, "AE": _AE_BASE, "VS": _VS_BASE, "LB": _LB_BASE}[domain]
    parts = []
    for name, _, cond in conditions:
        parts.append(f"SELECT '{domain}' AS domain, '{name}' AS rule_name, {count_if(cond)} AS failed_count, "
                     f"coalesce(list(CASE WHEN {cond} THEN USUBJID END ORDER BY USUBJID ASC NULLS LAST) "
                     f"FILTER (WHERE {cond}), [])[1:100] AS failed_ids FROM {base}")
    return " UNION ALL ".join(parts)


FAILED_RECORD_IDS_SQL = " UNION ALL ".join(_failed_ids(d) for d in ("DM", "AE", "VS", "LB"))


def _quarantined(domain: str) -> str:
    conditions = {"DM": DM_RULE_CONDITIONS, "AE": AE_RULE_CONDITIONS, "VS": VS_RULE_CONDITIONS,
                  "LB": LB_RULE_CONDITIONS}[domain]
    base = {"DM": _DM_RULE_BASE, "AE": _AE_BASE, "VS": _VS_BASE, "LB": _LB_BASE}[domain]

    def names(sev: str) -> str:
        chosen = sorted((n, c) for n, s_, c in conditions if s_ == sev)
        if not chosen:
            return "CAST([] AS VARCHAR[])"
        items = ", ".join(f"CASE WHEN coalesce({c}, false) THEN '{n}' END" for n, c in chosen)
        return f"list_filter([{items}], lambda x: x IS NOT NULL)"

    return (f"SELECT '{domain}' AS domain, _source_key, _line, USUBJID, {names('error')} AS error_rules, "
            f"{names('warning')} AS warning_rules FROM {base}")


QUARANTINE_SPLIT_SQL = ("SELECT * FROM (" + " UNION ALL ".join(_quarantined(d) for d in ("DM", "AE", "VS", "LB"))
                        + ") WHERE len(error_rules) > 0")

VALIDATE_AND_QUARANTINE_SQL = f"""
WITH r AS (
  SELECT 'DM' AS domain, * FROM ({RULES_DM_SQL}) UNION ALL SELECT 'AE', * FROM ({RULES_AE_SQL})
  UNION ALL SELECT 'VS', * FROM ({RULES_VS_SQL}) UNION ALL SELECT 'LB', * FROM ({RULES_LB_SQL})
),
q AS (SELECT domain, count(*) AS n FROM ({QUARANTINE_SPLIT_SQL}) GROUP BY domain),
s AS (
  SELECT domain, CAST(count(*) AS INTEGER) AS total_checks, CAST(sum(CASE WHEN passed THEN 1 ELSE 0 END) AS INTEGER)
           AS passed_checks,
         CAST(sum(CASE WHEN NOT passed THEN 1 ELSE 0 END) AS INTEGER) AS failed_checks,
         CAST(sum(CASE WHEN NOT passed AND severity = 'error' THEN 1 ELSE 0 END) AS INTEGER) AS error_failures,
         CAST(sum(CASE WHEN NOT passed AND severity = 'warning' THEN 1 ELSE 0 END) AS INTEGER) AS warning_failures,
         max(records_checked) AS records_checked
  FROM r GROUP BY domain
)
SELECT s.domain, CASE WHEN error_failures > 0 THEN 'failed' WHEN warning_failures > 0 THEN 'passed_with_warnings'
                      ELSE 'passed' END AS status,
       total_checks, passed_checks, failed_checks, error_failures, warning_failures, CAST(records_checked AS BIGINT)
         AS records_checked, CAST(coalesce(q.n, 0) AS BIGINT) AS records_quarantined
FROM s LEFT JOIN q ON q.domain = s.domain
"""

BRONZE_TO_SILVER_SQL = f"""
SELECT 'bronze_to_silver' AS job_name, {RUN_TS} AS run_ts, 'dev' AS environment,
       (SELECT count(*) FROM ({SILVER_DM_SQL})) AS dm_rows, (SELECT count(*) FROM ({SILVER_AE_SQL})) AS ae_rows,
       (SELECT count(*) FROM ({SILVER_VS_SQL})) AS vs_rows, (SELECT count(*) FROM ({SILVER_LB_SQL})) AS lb_rows
"""

SILVER_TO_GOLD_SQL = f"""
WITH {FACT_CTES}
SELECT 'dim_subject' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim
UNION ALL SELECT 'dim_site', count(*) FROM (SELECT DISTINCT site_id, country FROM dim)
UNION ALL SELECT 'fact_adverse_events', count(*) FROM fae
UNION ALL SELECT 'fact_vital_signs', count(*) FROM fvs
UNION ALL SELECT 'fact_lab_results', count(*) FROM flb
UNION ALL SELECT 'summary_subjects_by_site', count(*) FROM (SELECT DISTINCT site_id, treatment_arm FROM dim)
"""

EXPORT_DOMAINS_SQL = f"""
WITH dm AS ({SILVER_DM_SQL}), ae AS ({SILVER_AE_SQL}), vs AS ({SILVER_VS_SQL}), lb AS ({SILVER_LB_SQL}),
lists AS (SELECT coalesce(list_sort(list_distinct(list(SITEID))), []) AS sites,
                 coalesce(list_sort(list_distinct(list(ARM))), []) AS arms FROM dm),
c AS (
  SELECT 'DM' AS domain, count(*) AS row_count, count(DISTINCT USUBJID) AS subject_count FROM dm
  UNION ALL SELECT 'AE', count(*), count(DISTINCT USUBJID) FROM ae
  UNION ALL SELECT 'VS', count(*), count(DISTINCT USUBJID) FROM vs
  UNION ALL SELECT 'LB', count(*), count(DISTINCT USUBJID) FROM lb
)
SELECT domain, CAST(row_count AS BIGINT) AS row_count, CAST(subject_count AS BIGINT) AS subject_count, sites, arms
FROM c, lists WHERE row_count > 0
"""


LANDING_TO_BRONZE_SQL = f"""
WITH {_NOTICE_RECORDS}
SELECT notice_id, record_index, source_key, size_bytes,
       CASE WHEN landing_path THEN string_split(source_key, '/')[2] ELSE 'unknown' END AS source_system,
       CASE WHEN landing_path THEN string_split(source_key, '/')[3] ELSE 'unknown' END AS domain,
       filename, file_extension, reason_code IS NULL AS valid,
       CASE reason_code WHEN 'too large' THEN 'file exceeds the 5 GiB limit' WHEN 'empty' THEN 'file is empty'
            WHEN 'type' THEN 'unsupported file type' WHEN 'missing' THEN 'file not found in the landing bucket' END
         AS reason,
       {_UUID} AS ingestion_id,
       CASE WHEN reason_code IS NULL THEN
         'bronze/' || CASE WHEN landing_path THEN string_split(source_key, '/')[2] ELSE 'unknown' END || '/' ||
         CASE WHEN landing_path THEN string_split(source_key, '/')[3] ELSE 'unknown' END ||
         '/year=2026/month=01/day=01/' || {_UUID} || '_' || filename END AS bronze_key,
       CASE WHEN reason_code IS NULL THEN 'ingested' ELSE 'rejected' END AS status
FROM manifest
"""

DECLARATIVE_RULES_SQL = f"""
WITH spec AS (
  SELECT generate_subscripts(columns, 1) AS pos, unnest(columns) AS c FROM (
    SELECT columns, list_transform(string_split(version, '.'),
                                   lambda p: coalesce(TRY_CAST(regexp_extract(p, '([0-9]+)', 1) AS INTEGER), 0)) AS vk
    FROM contract_specs WHERE contract_name = 'clinical_dm'
  ) QUALIFY row_number() OVER (ORDER BY vk DESC) = 1
),
cells AS ({_cells("DM")}),
n AS (SELECT count(*) AS n FROM bronze_dm),
present AS (SELECT DISTINCT column_name FROM cells),
repeated AS (SELECT column_name, value FROM cells GROUP BY column_name, value HAVING count(*) > 1),
rules AS (
  SELECT pos, 1 AS k, c.name || '_not_null' AS rule_name, c.name AS column_name, 'not_null' AS kind FROM spec
    WHERE NOT c.nullable
  UNION ALL SELECT pos, 2, c.name || '_unique', c.name, 'unique' FROM spec WHERE c."unique"
  UNION ALL SELECT pos, 3, c.name || '_allowed', c.name, 'allowed' FROM spec WHERE c.allowed_values IS NOT NULL
  UNION ALL SELECT pos, 4, c.name || '_range', c.name, 'range' FROM spec
    WHERE c.min_value IS NOT NULL OR c.max_value IS NOT NULL
),
fails AS (
  SELECT r.rule_name,
         sum(CASE
           WHEN r.kind = 'not_null' THEN CASE WHEN x.value IS NULL THEN 1 ELSE 0 END
           WHEN r.kind = 'unique' THEN CASE WHEN EXISTS (SELECT 1 FROM repeated q WHERE q.column_name = x.column_name
                                                         AND q.value IS NOT DISTINCT FROM x.value) THEN 1 ELSE 0 END
           WHEN r.kind = 'allowed' THEN CASE WHEN x.value IS NOT NULL
                                              AND NOT list_contains(s.c.allowed_values, x.value) THEN 1 ELSE 0 END
           ELSE CASE WHEN coalesce({text_int('x.value')} < s.c.min_value, false)
                       OR coalesce({text_int('x.value')} > s.c.max_value, false) THEN 1 ELSE 0 END
         END) AS failed
  FROM rules r JOIN spec s ON s.pos = r.pos JOIN cells x ON x.column_name = r.column_name
  GROUP BY r.rule_name
)
SELECT r.rule_name, r.column_name, r.kind, 'error' AS severity, CAST(n.n AS BIGINT) AS records_checked,
       CAST(CASE WHEN r.column_name IN (SELECT column_name FROM present) THEN coalesce(f.failed, 0) ELSE n.n END
            AS BIGINT) AS records_failed,
       CASE WHEN r.column_name IN (SELECT column_name FROM present) THEN coalesce(f.failed, 0) ELSE n.n END = 0
         AS passed
FROM rules r CROSS JOIN n LEFT JOIN fails f ON f.rule_name = r.rule_name
ORDER BY r.pos, r.k
"""


AE_SEQUENCE_NUMBERS_SQL = f"""
WITH r AS (SELECT USUBJID, _source_key, _line, AETERM, {lenient_date('AESTDTC')} AS start_date FROM bronze_ae
           WHERE USUBJID IS NOT NULL)
SELECT USUBJID, _source_key, _line, start_date,
       CAST(row_number() OVER (PARTITION BY USUBJID ORDER BY start_date ASC NULLS LAST, AETERM ASC NULLS LAST,
                                _source_key ASC NULLS LAST, _line ASC NULLS LAST) AS INTEGER) AS derived_seq,
       CASE WHEN start_date IS NOT NULL THEN CAST(dense_rank() OVER (PARTITION BY USUBJID, start_date IS NULL
                                                                     ORDER BY start_date) AS INTEGER) END
         AS derived_visitnum
FROM r
"""

MONTHLY_KPIS_SQL = WEEKLY_KPIS_SQL.replace("date_trunc('week'", "date_trunc('month'")


_SILVER_KEEP = {
    "DM": f"USUBJID IS NOT NULL AND {text_int('AGE')} BETWEEN 0 AND 120 AND upper(SEX) IN ('M', 'F', 'U')",
    "AE": "USUBJID IS NOT NULL AND AETERM IS NOT NULL",
    "VS": "USUBJID IS NOT NULL",
    "LB": "USUBJID IS NOT NULL",
}


def _refresh_domain(domain: str) -> str:
    table = BRONZE_TABLE[domain]
    d = domain.lower()
    conditions = {"DM": DM_RULE_CONDITIONS, "AE": AE_RULE_CONDITIONS, "VS": VS_RULE_CONDITIONS,
                  "LB": LB_RULE_CONDITIONS}[domain]
    errors = " OR ".join(f"coalesce({c}, false)" for _, sev, c in conditions if sev == "error")
    base = {
        "DM": (f"SELECT b.*, {text_int('b.AGE')} AS _age, (SELECT count(*) FROM acc_{d} x "
               f"WHERE x.USUBJID IS NOT DISTINCT FROM b.USUBJID) AS _copies, substr(b.RFSTDTC, 1, 10) AS _head "
               f"FROM acc_{d} b"),
        "AE": f"SELECT * FROM acc_{d}",
        "VS": f"SELECT *, {nan_null('VSSTRESN')} AS _v FROM acc_{d}",
        "LB": f"SELECT *, {nan_null('LBORNRLO')} AS _lo, {nan_null('LBORNRHI')} AS _hi FROM acc_{d}",
    }[domain]
    gold = "count(DISTINCT CASE WHEN kept THEN USUBJID END)" if domain == "DM" else "sum(CASE WHEN kept THEN 1 ELSE 0 END)"
    return f"""
acc_{d} AS (SELECT * FROM {table} b WHERE NOT EXISTS (
  SELECT 1 FROM held h WHERE h.object_key = b._source_key AND h.domain = '{domain}')),
flag_{d} AS (SELECT *, ({errors}) AS err FROM ({base})),
keep_{d} AS (SELECT *, (NOT err AND {_SILVER_KEEP[domain]}) AS kept FROM flag_{d}),
sum_{d} AS (
  SELECT '{domain}' AS domain, count(DISTINCT _source_key) AS files_accepted,
         (SELECT count(*) FROM held WHERE domain = '{domain}') AS files_quarantined, count(*) AS rows_received,
         count(*) - sum(CASE WHEN kept THEN 1 ELSE 0 END) AS rows_quarantined,
         sum(CASE WHEN kept THEN 1 ELSE 0 END) AS silver_rows, {gold} AS gold_rows
  FROM keep_{d}
)"""


STUDY_REFRESH_SQL = f"""
WITH gate AS ({CONTRACT_GATE_SQL}),
held AS (SELECT object_key, domain FROM gate WHERE action = 'quarantine'),
{",".join(_refresh_domain(dm) for dm in ("DM", "AE", "VS", "LB"))}
SELECT domain, CAST(files_accepted AS BIGINT) AS files_accepted, CAST(files_quarantined AS BIGINT) AS files_quarantined,
       CAST(rows_received AS BIGINT) AS rows_received, CAST(coalesce(rows_quarantined, 0) AS BIGINT) AS rows_quarantined,
       CAST(coalesce(silver_rows, 0) AS BIGINT) AS silver_rows, CAST(coalesce(gold_rows, 0) AS BIGINT) AS gold_rows
FROM (SELECT * FROM sum_dm UNION ALL SELECT * FROM sum_ae UNION ALL SELECT * FROM sum_vs UNION ALL SELECT * FROM sum_lb)
"""
