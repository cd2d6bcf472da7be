"""Reference SQL (DuckDB dialect) for the safety-monitoring queries."""

from __future__ import annotations

from trialforge.plans.oracle_sql import FACT_CTES, lenient_date

AE_SIGNAL_DETECTION_SQL = f"""
WITH {FACT_CTES},
arm AS (SELECT treatment_arm, count(*) AS size FROM dim
        WHERE treatment_arm IN ('PLACEBO', 'TREATMENT_LOW', 'TREATMENT_HIGH') GROUP BY 1),
hit AS (SELECT DISTINCT ae_preferred_term AS term, f.usubjid, d.treatment_arm FROM fae f JOIN dim d USING (subject_key)
        WHERE ae_preferred_term IS NOT NULL AND d.treatment_arm IN (SELECT treatment_arm FROM arm)),
counted AS (SELECT term, a.treatment_arm, size, count(hit.usubjid) AS n
            FROM (SELECT DISTINCT term FROM hit) CROSS JOIN arm a LEFT JOIN hit USING (term, treatment_arm) GROUP BY ALL),
cell AS (SELECT *, sum(n) OVER (PARTITION BY term) AS affected, (SELECT sum(size) FROM arm) AS everyone FROM counted),
expected AS (SELECT *, affected * size / everyone AS e, (everyone - affected) * size / everyone AS u FROM cell),
result AS (SELECT term,
       max(CASE WHEN treatment_arm = 'PLACEBO' THEN round(CAST(n * 100.0 / size AS DECIMAL(38, 9)), 1) END)::DOUBLE AS placebo_pct,
       max(CASE WHEN treatment_arm = 'TREATMENT_LOW' THEN round(CAST(n * 100.0 / size AS DECIMAL(38, 9)), 1) END)::DOUBLE AS low_pct,
       max(CASE WHEN treatment_arm = 'TREATMENT_HIGH' THEN round(CAST(n * 100.0 / size AS DECIMAL(38, 9)), 1) END)::DOUBLE AS high_pct,
       CASE WHEN count(*) = 3 AND min(e) > 0 AND min(u) > 0
            THEN exp(-sum((n - e) ** 2 / nullif(e, 0) + (size - n - u) ** 2 / nullif(u, 0)) / 2) END AS p_value
FROM expected GROUP BY term)
SELECT term AS ae_preferred_term, placebo_pct, low_pct, high_pct, p_value, coalesce(p_value < 0.05, false) AS signal FROM result
"""

TIME_TO_SERIOUS_EVENT_SQL = f"""
WITH {FACT_CTES},
contact AS (SELECT usubjid, start_date AS d FROM fae UNION ALL SELECT usubjid, measurement_date FROM fvs
            UNION ALL SELECT usubjid, collection_date FROM flb UNION ALL SELECT usubjid, end_date FROM dim),
last AS (SELECT usubjid, max(d) AS d FROM contact GROUP BY 1),
subject AS (SELECT dim.usubjid, treatment_arm, enrollment_date AS e, last.d AS last,
                   (SELECT min(start_date) FROM fae WHERE fae.usubjid = dim.usubjid AND is_serious = 'Y' AND start_date >= enrollment_date) AS event
            FROM dim LEFT JOIN last USING (usubjid) WHERE enrollment_date IS NOT NULL),
dated AS (SELECT treatment_arm, event IS NOT NULL AS hit, CASE WHEN event IS NOT NULL THEN event - e ELSE greatest(coalesce(last - e, 0), 0) END AS day
          FROM subject),
step AS (SELECT treatment_arm, day, count(*) AS events,
                (SELECT count(*) FROM dated o WHERE o.treatment_arm IS NOT DISTINCT FROM dated.treatment_arm AND o.day >= dated.day) AS at_risk
         FROM dated WHERE hit GROUP BY treatment_arm, day)
SELECT treatment_arm, CAST(day AS INTEGER) AS day, at_risk, events,
       product(1 - events / at_risk) OVER (PARTITION BY treatment_arm ORDER BY day) AS event_free
FROM step
"""

SITE_MONITORING_SQL = f"""
WITH {FACT_CTES},
result AS (SELECT usubjid, test_code, result_value, normal_range_indicator FROM fvs
           UNION ALL SELECT usubjid, test_code, result_value, normal_range_indicator FROM flb),
own AS (SELECT usubjid, avg((result_value IS NULL)::INT) AS missing,
               avg(coalesce(upper(trim(normal_range_indicator)) IN ('LOW', 'HIGH'), false)::INT) AS abnormal,
               stddev_samp(CASE WHEN test_code = 'SYSBP' THEN result_value END) AS spread FROM result GROUP BY 1),
event AS (SELECT usubjid, count(*) AS n FROM fae GROUP BY 1),
subject AS (SELECT site_id, coalesce(n, 0) AS n, missing, abnormal, spread
            FROM dim LEFT JOIN own USING (usubjid) LEFT JOIN event USING (usubjid) WHERE site_id IS NOT NULL),
value AS (SELECT site_id, 'adverse_events' AS indicator, n::DOUBLE AS v FROM subject UNION ALL
          SELECT site_id, 'missing_results', missing FROM subject UNION ALL
          SELECT site_id, 'abnormal_results', abnormal FROM subject UNION ALL SELECT site_id, 'sysbp_spread', spread FROM subject),
study AS (SELECT indicator, avg(v) AS study_mean, stddev_samp(v) AS sd FROM value GROUP BY 1),
site AS (SELECT site_id, indicator, count(v) AS subjects, avg(v) AS site_mean FROM value WHERE v IS NOT NULL GROUP BY 1, 2),
scored AS (SELECT site_id, indicator, subjects, site_mean, study_mean, round((site_mean - study_mean) * sqrt(subjects) / nullif(sd, 0), 2) AS score
           FROM site JOIN study USING (indicator))
SELECT *, coalesce(abs(score) > 3, false) AS flagged FROM scored
"""

DEATH_RECONCILIATION_SQL = f"""
WITH newest AS (SELECT USUBJID AS usubjid, DTHFL, {lenient_date('DTHDTC')} AS death_date FROM bronze_dm WHERE USUBJID IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY USUBJID ORDER BY _ingested_at DESC, _source_key DESC, _line DESC) = 1),
dead AS (SELECT usubjid, death_date FROM newest WHERE death_date IS NOT NULL OR upper(trim(DTHFL)) = 'Y'),
fatal AS (SELECT USUBJID AS usubjid, count(*) AS n, max({lenient_date('AESTDTC')}) AS last FROM bronze_ae
          WHERE USUBJID IS NOT NULL AND upper(trim(AEOUT)) = 'FATAL' GROUP BY 1),
record AS (SELECT USUBJID AS usubjid, {lenient_date('AESTDTC')} AS d FROM bronze_ae UNION ALL
           SELECT USUBJID, {lenient_date('VSDTC')} FROM bronze_vs UNION ALL SELECT USUBJID, {lenient_date('LBDTC')} FROM bronze_lb)
SELECT usubjid, 'death_without_fatal_event' AS issue, death_date, 0::BIGINT AS records, NULL::DATE AS last_date
FROM dead WHERE usubjid NOT IN (SELECT usubjid FROM fatal)
UNION ALL SELECT usubjid, 'fatal_event_without_death', NULL, n, last FROM fatal WHERE usubjid NOT IN (SELECT usubjid FROM dead)
UNION ALL SELECT usubjid, 'record_after_death', death_date, count(*), max(d) FROM dead JOIN record USING (usubjid) WHERE d > death_date GROUP BY ALL
"""
